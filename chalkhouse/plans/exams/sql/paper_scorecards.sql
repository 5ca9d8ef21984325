SELECT a.paperviewid, a.paperviewname, avgscore, avgspendtime, maxscore, minscore, unpasscount, passcount, rate,
    a.dt, a.dn
FROM paper_averages a
JOIN paper_extremes e ON e.paperviewid = a.paperviewid AND e.dt = a.dt AND e.dn = a.dn
    AND e.paperviewname IS NOT DISTINCT FROM a.paperviewname
LEFT JOIN paper_pass_rates r ON r.paperviewid = a.paperviewid AND r.dt = a.dt AND r.dn = a.dn
    AND r.paperviewname IS NOT DISTINCT FROM a.paperviewname
