a AS (SELECT CAST(round(score * 10) AS INTEGER) AS bin FROM archive_catalog WHERE score > 0),
a2 AS (SELECT bin, 100.0 * count(*) / sum(count(*)) OVER () AS share FROM a WHERE bin >= 10 GROUP BY bin),
s AS (SELECT CAST(round_even(score * 10, 0) AS INTEGER) AS bin FROM snapshot_catalog WHERE score IS NOT NULL),
s2 AS (SELECT bin, 100.0 * count(*) / sum(count(*)) OVER () AS share FROM s GROUP BY bin)
SELECT coalesce(a2.bin, s2.bin) AS bin, coalesce(a2.share, 0.0) AS share_archive, coalesce(s2.share, 0.0) AS share_snapshot
FROM a2 FULL OUTER JOIN s2 ON a2.bin = s2.bin
