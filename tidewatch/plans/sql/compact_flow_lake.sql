-- Each message once, at its first landing; rows without any flow field are left out.
WITH m AS (
  SELECT
    flow_id, source_port, destination_port, dur + 0.0::DOUBLE AS dur, sbytes + 0.0::DOUBLE AS sbytes, dbytes +
    0.0::DOUBLE AS dbytes, sttl, dttl, sloss, dloss, sload + 0.0::DOUBLE AS sload, dload + 0.0::DOUBLE AS
    dload, spkts, dpkts, swin, dwin, stcpb, dtcpb, smeansz, dmeansz, trans_depth, res_bdy_len, sjit +
    0.0::DOUBLE AS sjit, djit + 0.0::DOUBLE AS djit, stime, ltime, sintpkt + 0.0::DOUBLE AS sintpkt, dintpkt +
    0.0::DOUBLE AS dintpkt, tcprtt + 0.0::DOUBLE AS tcprtt, synack + 0.0::DOUBLE AS synack, ackdat +
    0.0::DOUBLE AS ackdat, is_sm_ips_ports, ct_state_ttl, ct_flw_http_mthd, is_ftp_login, ct_ftp_cmd,
    ct_srv_src, ct_srv_dst, ct_dst_ltm, ct_src_ltm, ct_src_dport_ltm, ct_dst_sport_ltm, ct_dst_src_ltm, label,
    processing_time
  FROM flow_lake
  WHERE coalesce(
    flow_id::VARCHAR, source_port::VARCHAR, destination_port::VARCHAR, dur::VARCHAR, sbytes::VARCHAR,
    dbytes::VARCHAR, sttl::VARCHAR, dttl::VARCHAR, sloss::VARCHAR, dloss::VARCHAR, sload::VARCHAR,
    dload::VARCHAR, spkts::VARCHAR, dpkts::VARCHAR, swin::VARCHAR, dwin::VARCHAR, stcpb::VARCHAR,
    dtcpb::VARCHAR, smeansz::VARCHAR, dmeansz::VARCHAR, trans_depth::VARCHAR, res_bdy_len::VARCHAR,
    sjit::VARCHAR, djit::VARCHAR, stime::VARCHAR, ltime::VARCHAR, sintpkt::VARCHAR, dintpkt::VARCHAR,
    tcprtt::VARCHAR, synack::VARCHAR, ackdat::VARCHAR, is_sm_ips_ports::VARCHAR, ct_state_ttl::VARCHAR,
    ct_flw_http_mthd::VARCHAR, is_ftp_login::VARCHAR, ct_ftp_cmd::VARCHAR, ct_srv_src::VARCHAR,
    ct_srv_dst::VARCHAR, ct_dst_ltm::VARCHAR, ct_src_ltm::VARCHAR, ct_src_dport_ltm::VARCHAR,
    ct_dst_sport_ltm::VARCHAR, ct_dst_src_ltm::VARCHAR, label::VARCHAR) IS NOT NULL
)
SELECT
  flow_id, source_port, destination_port, dur, sbytes, dbytes, sttl, dttl, sloss, dloss, sload, dload, spkts,
  dpkts, swin, dwin, stcpb, dtcpb, smeansz, dmeansz, trans_depth, res_bdy_len, sjit, djit, stime, ltime,
  sintpkt, dintpkt, tcprtt, synack, ackdat, is_sm_ips_ports, ct_state_ttl, ct_flw_http_mthd, is_ftp_login,
  ct_ftp_cmd, ct_srv_src, ct_srv_dst, ct_dst_ltm, ct_src_ltm, ct_src_dport_ltm, ct_dst_sport_ltm,
  ct_dst_src_ltm, label,
  min(processing_time) AS processing_time, min(processing_time)::DATE AS date,
  date_part('hour', min(processing_time))::INTEGER AS hour
FROM m GROUP BY
  flow_id, source_port, destination_port, dur, sbytes, dbytes, sttl, dttl, sloss, dloss, sload, dload, spkts,
  dpkts, swin, dwin, stcpb, dtcpb, smeansz, dmeansz, trans_depth, res_bdy_len, sjit, djit, stime, ltime,
  sintpkt, dintpkt, tcprtt, synack, ackdat, is_sm_ips_ports, ct_state_ttl, ct_flw_http_mthd, is_ftp_login,
  ct_ftp_cmd, ct_srv_src, ct_srv_dst, ct_dst_ltm, ct_src_ltm, ct_src_dport_ltm, ct_dst_sport_ltm,
  ct_dst_src_ltm, label
