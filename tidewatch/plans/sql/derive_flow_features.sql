-- The eight derived features of every landed flow (NaN and infinities count as null).
WITH f AS (
  SELECT flow_id, processing_time,
         CASE WHEN (lower(dur::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN dur::DOUBLE END AS dur,
         CASE WHEN (lower(sbytes::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN sbytes::DOUBLE END AS sbytes,
         CASE WHEN (lower(dbytes::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN dbytes::DOUBLE END AS dbytes,
         CASE WHEN (lower(sttl::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN sttl::DOUBLE END AS sttl,
         CASE WHEN (lower(dttl::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN dttl::DOUBLE END AS dttl,
         CASE WHEN (lower(sloss::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN sloss::DOUBLE END AS sloss,
         CASE WHEN (lower(dloss::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN dloss::DOUBLE END AS dloss,
         CASE WHEN (lower(sload::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN sload::DOUBLE END AS sload,
         CASE WHEN (lower(dload::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN dload::DOUBLE END AS dload,
         CASE WHEN (lower(spkts::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN spkts::DOUBLE END AS spkts,
         CASE WHEN (lower(dpkts::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN dpkts::DOUBLE END AS dpkts,
         CASE WHEN (lower(swin::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN swin::DOUBLE END AS swin,
         CASE WHEN (lower(dwin::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN dwin::DOUBLE END AS dwin,
         CASE WHEN (lower(stcpb::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN stcpb::DOUBLE END AS stcpb,
         CASE WHEN (lower(dtcpb::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN dtcpb::DOUBLE END AS dtcpb,
         CASE WHEN (lower(smeansz::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN smeansz::DOUBLE END AS smeansz,
         CASE WHEN (lower(dmeansz::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN dmeansz::DOUBLE END AS dmeansz,
         CASE WHEN (lower(trans_depth::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN trans_depth::DOUBLE END AS trans_depth,
         CASE WHEN (lower(res_bdy_len::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN res_bdy_len::DOUBLE END AS res_bdy_len,
         CASE WHEN (lower(sjit::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN sjit::DOUBLE END AS sjit,
         CASE WHEN (lower(djit::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN djit::DOUBLE END AS djit,
         CASE WHEN (lower(stime::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN stime::DOUBLE END AS stime,
         CASE WHEN (lower(ltime::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN ltime::DOUBLE END AS ltime,
         CASE WHEN (lower(sintpkt::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN sintpkt::DOUBLE END AS sintpkt,
         CASE WHEN (lower(dintpkt::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN dintpkt::DOUBLE END AS dintpkt,
         CASE WHEN (lower(tcprtt::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN tcprtt::DOUBLE END AS tcprtt,
         CASE WHEN (lower(synack::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN synack::DOUBLE END AS synack,
         CASE WHEN (lower(ackdat::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN ackdat::DOUBLE END AS ackdat,
         CASE WHEN (lower(is_sm_ips_ports::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN is_sm_ips_ports::DOUBLE END AS is_sm_ips_ports,
         CASE WHEN (lower(ct_state_ttl::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN ct_state_ttl::DOUBLE END AS ct_state_ttl,
         CASE WHEN (lower(ct_flw_http_mthd::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN ct_flw_http_mthd::DOUBLE END AS ct_flw_http_mthd,
         CASE WHEN (lower(is_ftp_login::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN is_ftp_login::DOUBLE END AS is_ftp_login,
         CASE WHEN (lower(ct_ftp_cmd::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN ct_ftp_cmd::DOUBLE END AS ct_ftp_cmd,
         CASE WHEN (lower(ct_srv_src::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN ct_srv_src::DOUBLE END AS ct_srv_src,
         CASE WHEN (lower(ct_srv_dst::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN ct_srv_dst::DOUBLE END AS ct_srv_dst,
         CASE WHEN (lower(ct_dst_ltm::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN ct_dst_ltm::DOUBLE END AS ct_dst_ltm,
         CASE WHEN (lower(ct_src_ltm::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN ct_src_ltm::DOUBLE END AS ct_src_ltm,
         CASE WHEN (lower(ct_src_dport_ltm::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN ct_src_dport_ltm::DOUBLE END AS ct_src_dport_ltm,
         CASE WHEN (lower(ct_dst_sport_ltm::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN ct_dst_sport_ltm::DOUBLE END AS ct_dst_sport_ltm,
         CASE WHEN (lower(ct_dst_src_ltm::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN ct_dst_src_ltm::DOUBLE END AS ct_dst_src_ltm
  FROM flow_lake WHERE flow_id IS NOT NULL
)
SELECT flow_id, processing_time,
       CASE WHEN isfinite(sbytes + dbytes) THEN sbytes + dbytes END AS bytes_total,
       CASE WHEN isfinite(spkts + dpkts) THEN spkts + dpkts END AS pkts_total,
       CASE WHEN isfinite(CASE WHEN dbytes + 1 <> 0 THEN sbytes / (dbytes + 1) END) THEN CASE WHEN dbytes + 1 <> 0 THEN sbytes / (dbytes + 1) END END AS byte_ratio,
       CASE WHEN isfinite(CASE WHEN dpkts + 1 <> 0 THEN spkts / (dpkts + 1) END) THEN CASE WHEN dpkts + 1 <> 0 THEN spkts / (dpkts + 1) END END AS pkt_ratio,
       CASE WHEN isfinite(CASE WHEN dload + 1 <> 0 THEN sload / (dload + 1) END) THEN CASE WHEN dload + 1 <> 0 THEN sload / (dload + 1) END END AS load_ratio,
       CASE WHEN isfinite(abs(sttl - dttl)) THEN abs(sttl - dttl) END AS ttl_diff,
       CASE WHEN isfinite(sjit + djit) THEN sjit + djit END AS jit_total,
       CASE WHEN isfinite(smeansz + dmeansz) THEN smeansz + dmeansz END AS mean_size_total
FROM f
