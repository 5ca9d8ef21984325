"""Raw feed definitions: fields, field types and the columns derived before a record is stored."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from chalkhouse.days import DAY_AND_TENANT
from chalkhouse.functions.labels import registration_source
from chalkhouse.functions.masking import PASSWORD_MASK, mask_name, mask_phone

CATALOG_LOG = "catalog_log"
DERIVED = "derived"


@dataclass(frozen=True)
class Feed:
    """Definition of one raw record type.

    ``layout`` lists the table's columns in order, each as ``name`` for text or as ``name:type``
    with a type from ``functions.fields.FIELD_TYPES``. A ``name:derived`` column is never read from
    the input. ``derive`` returns the expressions for derived and masked columns.
    """

    name: str
    raw_table: str
    layout: str
    derive: Callable[[], dict[str, Column]] | None = None

    @cached_property
    def columns(self) -> dict[str, str]:
        """Mapping of column name to field type."""
        entries = (entry.partition(":") for entry in self.layout.split())
        return {name: field_type or "text" for name, _, field_type in entries}

    @property
    def fields(self) -> list[str]:
        """Names of the fields read from the input."""
        return [
            name for name, field_type in self.columns.items() if field_type != DERIVED
        ]

    @property
    def int_fields(self) -> list[str]:
        return [
            name for name, field_type in self.columns.items() if field_type == "int"
        ]

    @property
    def partitions(self) -> tuple[str, ...]:
        """Partition columns: day and tenant, or only tenant for an undated feed."""
        return tuple(name for name in DAY_AND_TENANT if name in self.columns)


def _mask_personal_data() -> dict[str, Column]:
    return {
        "fullname": mask_name(col("fullname")),
        "phone": mask_phone(col("phone")),
        "password": lit(PASSWORD_MASK),
    }


def _derive_source_name() -> dict[str, Column]:
    return {"regsourcename": registration_source(col("regsource"))}


# Field names match the upstream schemas, including misspellings (sequece, sequnece, columm_sitetype).

MEMBER = Feed(
    "member",
    "member_log",
    """uid:int ad_id:int birthday email fullname iconurl lastlogin mailaddr memberlevel password:derived
    paymoney phone qq register regupdatetime unitname userip zipcode dt dn""",
    _mask_personal_data,
)
REGTYPE = Feed(
    "regtype",
    "regtype_log",
    """uid:int appkey appregurl bdp_uuid createtime isranreg regsource regsourcename:derived websiteid:int
    dt dn""",
    _derive_source_name,
)
MEMBER_PAY = Feed(
    "member_pay", "member_pay_log", "uid:int paymoney:money siteid:int vip_id:int dt dn"
)
AD = Feed("ad", CATALOG_LOG, "adid:int adname dn")
WEBSITE = Feed(
    "website",
    CATALOG_LOG,
    "siteid:int delete:int sitename siteurl createtime creator dn",
)
VIP_LEVEL = Feed(
    "vip_level",
    CATALOG_LOG,
    """vip_id:int vip_level start_time end_time last_modify_time max_free min_free next_level operator
    discountval dn""",
)

SALE_COURSE = Feed(
    "sale_course",
    CATALOG_LOG,
    """courseid:id coursename status pointlistid:id majorid:id chapterid:id chaptername edusubjectid:id
    edusubjectname teacherid:id teachername coursemanager money:money dt dn""",
)
CART = Feed(
    "cart",
    "cart_entries",
    "courseid:id orderid coursename discount:money sellmoney:money createtime:time dt dn",
)
COURSE_PAY = Feed(
    "course_pay",
    "course_pay_log",
    "orderid discount:money paymoney:money createtime:time dt dn",
)

ANSWER = Feed(
    "answer",
    "exam_answers",
    """userid:int paperviewid:int chapterid:int sitecourseid:int questionid:int majorid:int useranswer istrue
    lasttime opertype paperid:int spendtime:int score:score question_answer:int dt dn""",
)
SITE_COURSE = Feed(
    "site_course",
    CATALOG_LOG,
    """sitecourseid:int siteid:int courseid:int boardid:int sitecoursename coursechapter sequence status
    helppaperstatus servertype showstatus creator createtime dt dn""",
)
COURSE = Feed(
    "course",
    CATALOG_LOG,
    """courseid:int majorid:int chapterlistid:int pointlistid:int coursename coursechapter sequnece isadvc
    status creator createtime dt dn""",
)
COURSE_SUBJECT = Feed(
    "course_subject",
    CATALOG_LOG,
    "courseeduid:int edusubjectid:int courseid:int majorid:int creator createtime dt dn",
)
CHAPTER = Feed(
    "chapter",
    CATALOG_LOG,
    """chapterid:int chapterlistid:int courseid:int chapternum:int outchapterid:int chaptername sequence
    showstatus status creator createtime dt dn""",
)
CHAPTER_LIST = Feed(
    "chapter_list",
    CATALOG_LOG,
    "chapterlistid:int courseid:int chapterallnum:int chapterlistname sequence status creator createtime dt dn",
)
POINT = Feed(
    "point",
    CATALOG_LOG,
    """pointid:int courseid:int pointname pointyear chapter creator createtime status modifystatus
    excisenum:int pointlistid:int chapterid:int sequece pointdescribe pointlevel typelist score:score thought
    remid pointnamelist typelistids pointlist dt dn""",
)
POINT_QUESTION = Feed(
    "point_question",
    CATALOG_LOG,
    "pointid:int questionid:int questype:int creator createtime dt dn",
)
MAJOR = Feed(
    "major",
    CATALOG_LOG,
    """majorid:int businessid:int siteid:int majorname shortname status sequence columm_sitetype creator
    createtime dt dn""",
)
EXAM_SITE = Feed(
    "exam_site",
    CATALOG_LOG,
    """siteid:int sitename domain sequence multicastserver templateserver status multicastgateway
    multicastport creator createtime dt dn""",
)
BUSINESS = Feed(
    "business",
    CATALOG_LOG,
    "businessid:int siteid:int businessname sequence status creator createtime dt dn",
)
PAPER_VIEW = Feed(
    "paper_view",
    CATALOG_LOG,
    """paperviewid:int paperid:int dayiid:int paperviewcatid:int paperviewname paperparam openstatus
    explainurl iscontest contesttime conteststarttime contestendtime contesttimelimit status modifystatus
    description papertype downurl paperuse paperdifficult testreport paperuseshow creator createtime dt dn""",
)
CENTER_PAPER = Feed(
    "center_paper",
    CATALOG_LOG,
    "paperviewid:int centerid:int openstatus sequence creator createtime dt dn",
)
CENTER = Feed(
    "center",
    CATALOG_LOG,
    """centerid:int centername centeryear centertype openstatus centerparam description sequence provideuser
    centerviewtype stage creator createtime dt dn""",
)
PAPER = Feed(
    "paper",
    CATALOG_LOG,
    """paperid:int papercatid:int courseid:int chapterid:int chapterlistid:int totalscore:score paperyear
    chapter suitnum papername status creator createtime dt dn""",
)
QUESTION = Feed(
    "question",
    CATALOG_LOG,
    """questionid:int parentid:int questypeid:int quesviewtype:int content answer analysis limitminute
    score:score_or_zero splitscore:score_or_zero status optnum:int lecture creator createtime modifystatus
    attanswer questag vanalysisaddr difficulty quesskill vdeoaddr dt dn""",
)
QUESTION_TYPE = Feed(
    "question_type",
    CATALOG_LOG,
    """questypeid:int quesviewtype:int viewtypename description status papertypename sequence remark
    splitscoretype creator createtime dt dn""",
)

COURSE_LEARN = Feed(
    "course_learn",
    "course_learn_log",
    """userId:int cwareId:int videoId:int chapterId:int edutypeId:int subjectId:int speed:int ts:int te:int
    ps:int pe:int sourceType""",
)

# Each group lists its large feeds first, so that they start first.
MEMBER_FEEDS = (MEMBER, REGTYPE, MEMBER_PAY, AD, WEBSITE, VIP_LEVEL)
SALE_FEEDS = (CART, COURSE_PAY, SALE_COURSE)
EXAM_CATALOG_FEEDS = (
    QUESTION,
    POINT_QUESTION,
    POINT,
    PAPER_VIEW,
    CENTER_PAPER,
    CENTER,
    PAPER,
    CHAPTER,
    CHAPTER_LIST,
    SITE_COURSE,
    COURSE,
    COURSE_SUBJECT,
    MAJOR,
    EXAM_SITE,
    BUSINESS,
    QUESTION_TYPE,
)
EXAM_FEEDS = (ANSWER, *EXAM_CATALOG_FEEDS)
WAREHOUSE_FEEDS = (*MEMBER_FEEDS, *EXAM_FEEDS, *SALE_FEEDS)
ALL_FEEDS = (*WAREHOUSE_FEEDS, COURSE_LEARN)
LINE_FEEDS = tuple(feed for feed in ALL_FEEDS if feed not in (ANSWER, CART))

# The amount column used for each sale feed's control totals during a load.
SALE_AMOUNT_COLUMNS = {SALE_COURSE: "money", CART: "sellmoney", COURSE_PAY: "paymoney"}
