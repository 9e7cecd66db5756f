-- The 10,000 raw flows with the smallest seeded hash of flow_id.
SELECT flow_id, attack_label, binary_label FROM flow_records
ORDER BY ('0x' || substr(md5(flow_id::VARCHAR || ':42'), 1, 15))::BIGINT LIMIT 10000
