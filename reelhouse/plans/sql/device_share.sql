-- Sessions and share of all sessions per device type.
SELECT device_type, COUNT(*) AS sessions, CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM viewing_enriched) AS share
FROM viewing_enriched GROUP BY device_type
