"""The five exam dimensions, and the answer detail table that joins each answer to all of them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from math import prod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from chalkhouse.days import ALL_DAYS, DAY_AND_TENANT, Days
from chalkhouse.operators.joins import Lookup, join_lookups, plan_broadcast_ranges
from chalkhouse.session import parallel_map
from chalkhouse.sources import feeds
from chalkhouse.sources.feeds import Feed
from chalkhouse.sources.records import RecordSource
from chalkhouse.tables.scratch import materialize, drop_materialized
from chalkhouse.tables.warehouse import (
    Warehouse,
    get_clean_table_name,
    repartition_and_sort,
)

ANSWER_DETAIL = "wide/exam_answer_detail"


@dataclass(frozen=True)
class DimensionJoin:
    """A feed joined into a dimension on ``key``, day and tenant."""

    feed: Feed
    key: str
    how: str = "inner"


@dataclass(frozen=True)
class Dimension:
    """A dimension built by joining ``root`` to the feeds in ``links``. Duplicate join keys fan out rows.

    Each of ``columns`` comes from the first feed that has a field of that name, unless ``renamed``
    maps it to another source field. ``answer_keys`` are the keys for joining answers to the dimension.
    ``in_detail`` lists the columns included in the detail table, as ``column`` or ``name_in_detail=column``.
    """

    name: str
    root: Feed
    links: tuple[DimensionJoin, ...]
    columns: str
    answer_keys: tuple[str, ...]
    in_detail: str
    renamed: Mapping[str, str] = field(default_factory=dict, compare=False)

    @property
    def table(self) -> str:
        return f"wide/exam_{self.name}"

    @property
    def detail_columns(self) -> dict[str, str]:
        """Mapping from detail table column names to this dimension's column names."""
        entries = (entry.partition("=") for entry in self.in_detail.split())
        return {name: column or name for name, _, column in entries}

    @property
    def matches(self) -> str:
        """The name of the column that ``match_counts`` adds."""
        return f"{self.name}_matches"

    def selected(self, columns: Sequence[str]) -> list[str]:
        """Return SQL select expressions for the detail ``columns`` that come from this dimension."""
        return [
            f"{column} AS {name}"
            for name, column in self.detail_columns.items()
            if name in columns
        ]

    def build(self, source: RecordSource, days: Days = ALL_DAYS) -> DataFrame:
        df = source.records(self.root, days)
        seen_columns = set(self.root.columns)
        for join in self.links:
            join_keys = [join.key, *DAY_AND_TENANT]
            new_columns = [
                name for name in join.feed.columns if name not in seen_columns
            ]
            df = df.join(
                source.records(join.feed, days).selectExpr(*join_keys, *new_columns),
                join_keys,
                join.how,
            )
            seen_columns.update(new_columns)
        columns = (
            f"{self.renamed.get(name, name)} AS {name}" for name in self.columns.split()
        )
        return df.selectExpr(*columns, *DAY_AND_TENANT)


COURSE = Dimension(
    name="course",
    root=feeds.SITE_COURSE,
    links=(
        DimensionJoin(feeds.COURSE, "courseid"),
        DimensionJoin(feeds.COURSE_SUBJECT, "courseid"),
    ),
    columns="""sitecourseid siteid courseid sitecoursename coursechapter sequence status sitecourse_creator
        sitecourse_createtime helppaperstatus servertype boardid showstatus majorid coursename isadvc
        chapterlistid pointlistid courseeduid edusubjectid""",
    renamed={"sitecourse_creator": "creator", "sitecourse_createtime": "createtime"},
    answer_keys=("sitecourseid",),
    in_detail="""siteid courseid sitecoursename coursechapter course_sequence=sequence course_status=status
        course_creator=sitecourse_creator course_createtime=sitecourse_createtime helppaperstatus servertype
        boardid showstatus coursename isadvc courseeduid edusubjectid""",
)
CHAPTER = Dimension(
    name="chapter",
    root=feeds.CHAPTER,
    links=(
        DimensionJoin(feeds.CHAPTER_LIST, "chapterlistid"),
        DimensionJoin(feeds.POINT, "chapterid"),
        DimensionJoin(feeds.POINT_QUESTION, "pointid"),
    ),
    columns="""chapterid chapterlistid chaptername sequence showstatus status chapter_creator
        chapter_createtime chapter_courseid chapternum chapterallnum outchapterid chapterlistname pointid
        questionid questype pointname pointyear chapter excisenum pointlistid pointdescribe pointlevel
        typelist point_score thought remid pointnamelist typelistids pointlist""",
    renamed={
        "chapter_creator": "creator",
        "chapter_createtime": "createtime",
        "chapter_courseid": "courseid",
        "point_score": "score",
    },
    answer_keys=("chapterid", "questionid"),
    in_detail="""chapterlistid chaptername chapternum chapterallnum outchapterid chapterlistname pointid
        questype pointname pointyear chapter excisenum pointlistid pointdescribe pointlevel typelist
        point_score thought remid pointnamelist typelistids pointlist""",
)
MAJOR = Dimension(
    name="major",
    root=feeds.MAJOR,
    links=(
        DimensionJoin(feeds.EXAM_SITE, "siteid"),
        DimensionJoin(feeds.BUSINESS, "businessid"),
    ),
    columns="""majorid businessid siteid majorname shortname status sequence major_creator major_createtime
        businessname sitename domain multicastserver templateserver multicastgateway multicastport""",
    renamed={"major_creator": "creator", "major_createtime": "createtime"},
    answer_keys=("majorid",),
    in_detail="""businessid majorname shortname major_status=status major_sequence=sequence major_creator
        major_createtime businessname sitename domain multicastserver templateserver multicastgateway
        multicastport""",
)
PAPER = Dimension(
    name="paper",
    root=feeds.PAPER_VIEW,
    links=(
        DimensionJoin(feeds.CENTER_PAPER, "paperviewid", "left"),
        DimensionJoin(feeds.CENTER, "centerid", "left"),
        DimensionJoin(feeds.PAPER, "paperid"),
    ),
    columns="""paperviewid paperid paperviewname paperparam openstatus explainurl iscontest contesttime
        conteststarttime contestendtime contesttimelimit dayiid status paper_view_creator
        paper_view_createtime paperviewcatid modifystatus description paperuse paperdifficult testreport
        paperuseshow centerid sequence centername centeryear centertype provideuser centerviewtype stage
        papercatid courseid paperyear suitnum papername totalscore chapterid chapterlistid""",
    renamed={"paper_view_creator": "creator", "paper_view_createtime": "createtime"},
    answer_keys=("paperviewid",),
    in_detail="""paperid paperviewname paperparam openstatus explainurl iscontest contesttime conteststarttime
        contestendtime contesttimelimit dayiid paper_status=status paper_view_creator paper_view_createtime
        paperviewcatid modifystatus description paperuse testreport centerid paper_sequence=sequence
        centername centeryear centertype provideuser centerviewtype paper_stage=stage papercatid paperyear
        suitnum papername totalscore""",
)
QUESTION = Dimension(
    name="question",
    root=feeds.QUESTION,
    links=(DimensionJoin(feeds.QUESTION_TYPE, "questypeid"),),
    columns="""questionid parentid questypeid quesviewtype content answer analysis limitminute score splitscore
        status optnum lecture creator createtime modifystatus attanswer questag vanalysisaddr difficulty
        quesskill vdeoaddr viewtypename description papertypename remark splitscoretype""",
    answer_keys=("questionid",),
    in_detail="""question_parentid=parentid questypeid quesviewtype question_content=content
        question_answer=answer question_analysis=analysis question_limitminute=limitminute splitscore lecture
        question_creator=creator question_createtime=createtime question_modifystatus=modifystatus
        question_attanswer=attanswer question_questag=questag question_vanalysisaddr=vanalysisaddr
        question_difficulty=difficulty quesskill vdeoaddr question_description=description
        question_splitscoretype=splitscoretype""",
)
DIMENSIONS = (COURSE, CHAPTER, MAJOR, PAPER, QUESTION)

ANSWER_COLUMNS = """userid paperviewid chapterid sitecourseid questionid majorid useranswer istrue lasttime
    opertype spendtime score user_question_answer""".split()
# Answers with the same keys share the same catalog text, which compresses well when the rows are stored together.
DIMENSION_KEYS = ("chapterid", "paperviewid", "questionid", "sitecourseid", "majorid")
DETAIL_COLUMNS = (
    *ANSWER_COLUMNS,
    *(name for dimension in DIMENSIONS for name in dimension.detail_columns),
    *DAY_AND_TENANT,
)


def _build_dimension_lookups(
    spark: SparkSession,
    load_dimension: Callable[[Dimension], DataFrame],
    columns: Sequence[str],
    whole_chapter: bool,
) -> list[Lookup]:
    """Prune each dimension to ``columns`` and measure it, so small ones are broadcast without shuffling answers.

    Each dimension's columns are packed into one struct for the joins. Rows of over a hundred columns
    would be copied field by field at each join, and would disable Spark's whole-stage code generation.
    """

    def build_lookup(dimension: Dimension) -> Lookup:
        id_columns = (
            ("chapterid",)
            if whole_chapter and dimension is CHAPTER
            else dimension.answer_keys
        )
        join_keys = [*id_columns, *DAY_AND_TENANT]
        select_exprs = dimension.selected(columns)
        struct_exprs = (
            [f"struct({', '.join(select_exprs)}) AS of_{dimension.name}"]
            if select_exprs
            else []
        )
        return Lookup(
            load_dimension(dimension).selectExpr(*join_keys, *struct_exprs), join_keys
        )

    return parallel_map(spark, build_lookup, DIMENSIONS)


def _select_answer_columns(answers: DataFrame) -> DataFrame:
    return answers.withColumnRenamed("question_answer", "user_question_answer").select(
        *ANSWER_COLUMNS, *DAY_AND_TENANT
    )


def _join_dimensions(
    answers: DataFrame, lookups: Sequence[Lookup], columns: Sequence[str]
) -> DataFrame:
    joined = join_lookups(answers, lookups, "inner")
    flatten_exprs = (
        name if name in answers.columns else f"{name}.*" for name in joined.columns
    )
    return joined.selectExpr(*flatten_exprs).selectExpr(*columns)


def answer_detail(
    source: RecordSource,
    days: Days = ALL_DAYS,
    columns: Sequence[str] = DETAIL_COLUMNS,
    whole_chapter: bool = False,
) -> DataFrame:
    """Return one row per answer and combination of dimension matches, dropping answers unmatched in any dimension.

    An answer joins only to the knowledge points of its own question. With ``whole_chapter`` it joins to
    every point and question of its chapter instead, the legacy behavior that inflates all counts.
    """
    lookups = _build_dimension_lookups(
        source.spark,
        lambda dimension: dimension.build(source, days),
        columns,
        whole_chapter,
    )
    return _join_dimensions(
        _select_answer_columns(source.records(feeds.ANSWER, days)), lookups, columns
    )


def match_counts(
    source: RecordSource, days: Days, dimension: Dimension, columns: Sequence[str] = ()
) -> Lookup:
    """Count the dimension's rows, grouped by its answer join keys and the detail ``columns`` it provides."""
    join_keys = [*dimension.answer_keys, *DAY_AND_TENANT]
    df = dimension.build(source, days).selectExpr(
        *join_keys, *dimension.selected(columns)
    )
    return Lookup(
        df.groupBy(df.columns).agg(count("*").alias(dimension.matches)), join_keys
    )


def build_weighted_detail(
    source: RecordSource, days: Days, columns: Sequence[str]
) -> DataFrame:
    """Return the detail ``columns``, collapsing each answer's duplicate rows into one weighted by ``copies``.

    This avoids join fan-out from duplicate catalog rows, however many there are.
    """
    lookups = parallel_map(
        source.spark,
        lambda dimension: match_counts(source, days, dimension, columns),
        DIMENSIONS,
    )
    answers = _select_answer_columns(source.records(feeds.ANSWER, days))
    if not all(lookup.fits_broadcast for lookup in lookups):
        # Each salted join counts the answers first, so materialize the required columns to parse them only once.
        required_columns = {
            *columns,
            *(key for lookup in lookups for key in lookup.keys),
        }
        answers = materialize(
            answers.select(
                *(name for name in answers.columns if name in required_columns)
            )
        )
    joined = join_lookups(answers, lookups, "inner")
    return joined.select(
        *columns,
        prod(col(dimension.matches) for dimension in DIMENSIONS).alias("copies"),
    )


def write_dimensions(
    source: RecordSource,
    warehouse: Warehouse,
    days: Days = ALL_DAYS,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> None:
    """Write the dimension tables for ``days``."""

    def write_dimension(dimension: Dimension) -> None:
        df = dimension.build(source, days)
        warehouse.replace_days(
            dimension.table, df, days, lambda: source.days_of(dimension.root)
        )

    parallel_map(source.spark, write_dimension, dimensions)


def write_answer_detail(
    warehouse: Warehouse, days: Days = ALL_DAYS, whole_chapter: bool = False
) -> None:
    """Write the answer detail table for ``days`` from the loaded answers and the dimension tables.

    Answers are repartitioned and sorted before the joins widen them, so with broadcast dimensions the
    wide rows are written without another shuffle. If the dimensions are too large to broadcast for all
    days at once, each date range that fits is written as a separate job.
    """
    spark = warehouse.spark
    lookups = _build_dimension_lookups(
        spark,
        lambda dimension: warehouse.read(dimension.table, days),
        DETAIL_COLUMNS,
        whole_chapter,
    )

    def needs_shuffle(batch: Days) -> bool:
        return not all(lookup.of_days(batch).fits_broadcast for lookup in lookups)

    def read_answers(batch: Days) -> DataFrame:
        if needs_shuffle(batch):
            return _select_answer_columns(warehouse.records(feeds.ANSWER, batch))
        answers = warehouse.in_even_splits(
            get_clean_table_name(feeds.ANSWER), batch
        ).records(feeds.ANSWER, batch)
        return repartition_and_sort(_select_answer_columns(answers), DIMENSION_KEYS)

    def build_detail(batch: Days) -> DataFrame:
        return _join_dimensions(
            read_answers(batch),
            [lookup.of_days(batch) for lookup in lookups],
            DETAIL_COLUMNS,
        )

    def write_batch(batch: Days) -> None:
        warehouse.replace_days(
            ANSWER_DETAIL,
            build_detail(batch),
            batch,
            lambda: warehouse.days_of(feeds.ANSWER),
            needs_shuffle(batch),
            build_detail,
        )

    parallel_map(spark, write_batch, plan_broadcast_ranges(lookups, days))
    drop_materialized(*(lookup.rows for lookup in lookups))
