-- Mean completion, completed share and sessions per (device type, OS).
SELECT device_type, os, AVG(completion_rate) AS avg_completion_rate,
       CAST(count_if(is_completed_view) AS DOUBLE) / COUNT(*) AS completed_share, COUNT(*) AS sessions
FROM viewing_enriched GROUP BY device_type, os
