-- Raw flows per normalised attack category with percentage shares.
SELECT lower(regexp_replace(attack_label, '^\s+|\s+$', '', 'g')) AS attack_label,
       count(*) AS rows,
       round(100.0 * count(*) / (SELECT count(*) FROM flow_records), 2) AS percent
FROM flow_records GROUP BY 1
