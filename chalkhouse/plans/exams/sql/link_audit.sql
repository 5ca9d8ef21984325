SELECT dt, dn, count(*) AS answers, answers - count(courses) AS no_course, answers - count(chapters) AS no_chapter,
    answers - count(majors) AS no_major, answers - count(papers) AS no_paper,
    answers - count(questions) AS no_question, answers - count(copies) AS dropped,
    count(*) FILTER (copies > 1) AS multiplied, coalesce(sum(copies), 0)::BIGINT AS detail_rows
FROM (SELECT *, courses * chapters * majors * papers * questions AS copies FROM answer_matches)
GROUP BY dt, dn
