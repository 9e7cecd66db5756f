-- Landed flows matching the built-in DoS / reconnaissance rules (NaN or null fails a condition).
WITH f AS (
  SELECT flow_id, processing_time,
         coalesce(spkts > 80 AND sload > 50000 AND NOT (lower(sload::DOUBLE::VARCHAR) = 'nan') AND sintpkt < 0.01 AND NOT (lower(sintpkt::DOUBLE::VARCHAR) = 'nan'), false) AS dos,
         coalesce(spkts > 40 AND ct_src_dport_ltm > 1 AND sintpkt < 0.05 AND NOT (lower(sintpkt::DOUBLE::VARCHAR) = 'nan'), false) AS recon
  FROM flow_lake WHERE flow_id IS NOT NULL
)
SELECT flow_id, processing_time,
       list_filter([CASE WHEN dos THEN 'DoS' END, CASE WHEN recon THEN 'Reconnaissance' END], lambda x: x IS NOT NULL) AS matched_rules,
       CASE WHEN dos THEN 'BLOCK' ELSE 'ALERT' END AS decision
FROM f WHERE dos OR recon
