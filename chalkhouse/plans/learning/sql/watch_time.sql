WITH plays AS (
    SELECT "userId" AS userid, "videoId" AS videoid, ps, pe FROM course_learn_records WHERE 0 <= ps AND ps < pe
),
borders AS (
    SELECT userid, videoid, second, sum(step) AS step
    FROM (SELECT userid, videoid, unnest([ps, pe]) AS second, unnest([1, -1]) AS step FROM plays)
    GROUP BY ALL
),
levels AS (
    SELECT userid, videoid, sum(step) OVER w AS playing, lead(second) OVER w - second AS seconds
    FROM borders
    WINDOW w AS (PARTITION BY userid, videoid ORDER BY second)
)
SELECT *
FROM (SELECT userid, videoid, count(*) AS reports, sum(pe - ps)::BIGINT AS played_seconds FROM plays GROUP BY ALL)
JOIN (
    SELECT userid, videoid, (sum(seconds) FILTER (playing > 0))::BIGINT AS covered_seconds,
        count(*) FILTER (playing = 0) AS stretches
    FROM levels GROUP BY ALL
) USING (userid, videoid)
