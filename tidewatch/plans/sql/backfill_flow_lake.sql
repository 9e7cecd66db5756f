-- Captured flows that the lake lacks, under their own start time.
SELECT DISTINCT
  flow_id, source_port, destination_port, dur, sbytes, dbytes, sttl, dttl, sloss, dloss, sload, dload, spkts,
  dpkts, swin, dwin, stcpb, dtcpb, smeansz, dmeansz, trans_depth, res_bdy_len, sjit, djit, stime, ltime,
  sintpkt, dintpkt, tcprtt, synack, ackdat, is_sm_ips_ports, ct_state_ttl, CASE WHEN ct_flw_http_mthd =
  floor(ct_flw_http_mthd) THEN try_cast(ct_flw_http_mthd AS INTEGER) END AS ct_flw_http_mthd, CASE WHEN
  is_ftp_login = floor(is_ftp_login) THEN try_cast(is_ftp_login AS INTEGER) END AS is_ftp_login, ct_ftp_cmd,
  ct_srv_src, ct_srv_dst, ct_dst_ltm, ct_src_ltm, ct_src_dport_ltm, ct_dst_sport_ltm, ct_dst_src_ltm,
  binary_label AS label,
  to_timestamp(stime) AS processing_time, to_timestamp(stime)::DATE AS date,
  date_part('hour', to_timestamp(stime))::INTEGER AS hour
FROM flow_records
WHERE stime IS NOT NULL AND flow_id NOT IN (SELECT flow_id FROM flow_lake WHERE flow_id IS NOT NULL)
