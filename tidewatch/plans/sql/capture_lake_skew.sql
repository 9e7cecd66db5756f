-- Missing shares and means of the numeric fields that the capture and the lake share.
WITH c AS (
  SELECT 'source_port' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(source_port::DOUBLE) THEN source_port::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'destination_port' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(destination_port::DOUBLE) THEN destination_port::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'dur' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(dur::DOUBLE) THEN dur::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'sbytes' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(sbytes::DOUBLE) THEN sbytes::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'dbytes' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(dbytes::DOUBLE) THEN dbytes::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'sttl' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(sttl::DOUBLE) THEN sttl::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'dttl' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(dttl::DOUBLE) THEN dttl::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'sloss' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(sloss::DOUBLE) THEN sloss::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'dloss' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(dloss::DOUBLE) THEN dloss::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'sload' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(sload::DOUBLE) THEN sload::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'dload' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(dload::DOUBLE) THEN dload::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'spkts' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(spkts::DOUBLE) THEN spkts::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'dpkts' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(dpkts::DOUBLE) THEN dpkts::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'swin' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(swin::DOUBLE) THEN swin::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'dwin' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(dwin::DOUBLE) THEN dwin::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'stcpb' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(stcpb::DOUBLE) THEN stcpb::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'dtcpb' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(dtcpb::DOUBLE) THEN dtcpb::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'smeansz' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(smeansz::DOUBLE) THEN smeansz::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'dmeansz' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(dmeansz::DOUBLE) THEN dmeansz::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'trans_depth' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(trans_depth::DOUBLE) THEN trans_depth::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'res_bdy_len' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(res_bdy_len::DOUBLE) THEN res_bdy_len::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'sjit' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(sjit::DOUBLE) THEN sjit::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'djit' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(djit::DOUBLE) THEN djit::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'stime' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(stime::DOUBLE) THEN stime::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'ltime' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(ltime::DOUBLE) THEN ltime::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'sintpkt' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(sintpkt::DOUBLE) THEN sintpkt::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'dintpkt' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(dintpkt::DOUBLE) THEN dintpkt::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'tcprtt' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(tcprtt::DOUBLE) THEN tcprtt::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'synack' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(synack::DOUBLE) THEN synack::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'ackdat' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(ackdat::DOUBLE) THEN ackdat::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'is_sm_ips_ports' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(is_sm_ips_ports::DOUBLE) THEN is_sm_ips_ports::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'ct_state_ttl' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(ct_state_ttl::DOUBLE) THEN ct_state_ttl::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'ct_flw_http_mthd' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(ct_flw_http_mthd::DOUBLE) THEN ct_flw_http_mthd::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'is_ftp_login' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(is_ftp_login::DOUBLE) THEN is_ftp_login::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'ct_ftp_cmd' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(ct_ftp_cmd::DOUBLE) THEN ct_ftp_cmd::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'ct_srv_src' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(ct_srv_src::DOUBLE) THEN ct_srv_src::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'ct_srv_dst' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(ct_srv_dst::DOUBLE) THEN ct_srv_dst::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'ct_dst_ltm' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(ct_dst_ltm::DOUBLE) THEN ct_dst_ltm::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'ct_src_ltm' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(ct_src_ltm::DOUBLE) THEN ct_src_ltm::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'ct_src_dport_ltm' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(ct_src_dport_ltm::DOUBLE) THEN ct_src_dport_ltm::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'ct_dst_sport_ltm' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(ct_dst_sport_ltm::DOUBLE) THEN ct_dst_sport_ltm::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'ct_dst_src_ltm' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(ct_dst_src_ltm::DOUBLE) THEN ct_dst_src_ltm::DOUBLE END AS x FROM flow_records)
  UNION ALL SELECT 'label' AS feature, avg((x IS NULL)::INTEGER) AS capture_missing, avg(x) AS capture_mean FROM (SELECT CASE WHEN isfinite(binary_label::DOUBLE) THEN binary_label::DOUBLE END AS x FROM flow_records)
),
l AS (
  SELECT 'source_port' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(source_port::DOUBLE) THEN source_port::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'destination_port' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(destination_port::DOUBLE) THEN destination_port::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'dur' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(dur::DOUBLE) THEN dur::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'sbytes' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(sbytes::DOUBLE) THEN sbytes::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'dbytes' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(dbytes::DOUBLE) THEN dbytes::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'sttl' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(sttl::DOUBLE) THEN sttl::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'dttl' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(dttl::DOUBLE) THEN dttl::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'sloss' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(sloss::DOUBLE) THEN sloss::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'dloss' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(dloss::DOUBLE) THEN dloss::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'sload' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(sload::DOUBLE) THEN sload::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'dload' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(dload::DOUBLE) THEN dload::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'spkts' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(spkts::DOUBLE) THEN spkts::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'dpkts' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(dpkts::DOUBLE) THEN dpkts::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'swin' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(swin::DOUBLE) THEN swin::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'dwin' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(dwin::DOUBLE) THEN dwin::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'stcpb' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(stcpb::DOUBLE) THEN stcpb::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'dtcpb' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(dtcpb::DOUBLE) THEN dtcpb::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'smeansz' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(smeansz::DOUBLE) THEN smeansz::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'dmeansz' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(dmeansz::DOUBLE) THEN dmeansz::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'trans_depth' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(trans_depth::DOUBLE) THEN trans_depth::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'res_bdy_len' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(res_bdy_len::DOUBLE) THEN res_bdy_len::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'sjit' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(sjit::DOUBLE) THEN sjit::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'djit' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(djit::DOUBLE) THEN djit::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'stime' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(stime::DOUBLE) THEN stime::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'ltime' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(ltime::DOUBLE) THEN ltime::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'sintpkt' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(sintpkt::DOUBLE) THEN sintpkt::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'dintpkt' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(dintpkt::DOUBLE) THEN dintpkt::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'tcprtt' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(tcprtt::DOUBLE) THEN tcprtt::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'synack' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(synack::DOUBLE) THEN synack::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'ackdat' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(ackdat::DOUBLE) THEN ackdat::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'is_sm_ips_ports' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(is_sm_ips_ports::DOUBLE) THEN is_sm_ips_ports::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'ct_state_ttl' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(ct_state_ttl::DOUBLE) THEN ct_state_ttl::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'ct_flw_http_mthd' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(ct_flw_http_mthd::DOUBLE) THEN ct_flw_http_mthd::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'is_ftp_login' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(is_ftp_login::DOUBLE) THEN is_ftp_login::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'ct_ftp_cmd' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(ct_ftp_cmd::DOUBLE) THEN ct_ftp_cmd::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'ct_srv_src' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(ct_srv_src::DOUBLE) THEN ct_srv_src::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'ct_srv_dst' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(ct_srv_dst::DOUBLE) THEN ct_srv_dst::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'ct_dst_ltm' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(ct_dst_ltm::DOUBLE) THEN ct_dst_ltm::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'ct_src_ltm' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(ct_src_ltm::DOUBLE) THEN ct_src_ltm::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'ct_src_dport_ltm' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(ct_src_dport_ltm::DOUBLE) THEN ct_src_dport_ltm::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'ct_dst_sport_ltm' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(ct_dst_sport_ltm::DOUBLE) THEN ct_dst_sport_ltm::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'ct_dst_src_ltm' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(ct_dst_src_ltm::DOUBLE) THEN ct_dst_src_ltm::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
  UNION ALL SELECT 'label' AS feature, avg((x IS NULL)::INTEGER) AS lake_missing, avg(x) AS lake_mean FROM (SELECT CASE WHEN isfinite(label::DOUBLE) THEN label::DOUBLE END AS x FROM (SELECT * FROM flow_lake WHERE flow_id IS NOT NULL))
)
SELECT feature, capture_missing, lake_missing, capture_mean, lake_mean,
       abs(capture_mean - lake_mean) / (abs(capture_mean) + 1e-8) AS rel_change
FROM c JOIN l USING (feature)
