-- Distinct cleaned (device type, OS) pairs without NULL parts.
SELECT md5(device_type || '-' || os) AS device_sk, device_type, os
FROM (SELECT DISTINCT device_type, os FROM base_viewing_logs WHERE device_type IS NOT NULL AND os IS NOT NULL) d
