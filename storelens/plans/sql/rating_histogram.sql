SELECT round(score * 10) / 10 AS bin, count(*) AS n FROM archive_catalog WHERE score > 0 GROUP BY 1
