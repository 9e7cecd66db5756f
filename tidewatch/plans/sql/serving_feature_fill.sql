-- Serving-time features: training-mean fill, derive, then NaN/inf to null and nulls to 0.
WITH p AS (SELECT (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'dur') AS m_dur, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'sbytes') AS m_sbytes, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'dbytes') AS m_dbytes, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'sttl') AS m_sttl, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'dttl') AS m_dttl, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'sloss') AS m_sloss, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'dloss') AS m_dloss, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'sload') AS m_sload, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'dload') AS m_dload, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'spkts') AS m_spkts, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'dpkts') AS m_dpkts, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'swin') AS m_swin, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'dwin') AS m_dwin, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'stcpb') AS m_stcpb, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'dtcpb') AS m_dtcpb, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'smeansz') AS m_smeansz, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'dmeansz') AS m_dmeansz, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'trans_depth') AS m_trans_depth, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'res_bdy_len') AS m_res_bdy_len, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'sjit') AS m_sjit, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'djit') AS m_djit, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'stime') AS m_stime, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'ltime') AS m_ltime, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'sintpkt') AS m_sintpkt, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'dintpkt') AS m_dintpkt, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'tcprtt') AS m_tcprtt, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'synack') AS m_synack, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'ackdat') AS m_ackdat, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'is_sm_ips_ports') AS m_is_sm_ips_ports, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'ct_state_ttl') AS m_ct_state_ttl, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'ct_flw_http_mthd') AS m_ct_flw_http_mthd, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'is_ftp_login') AS m_is_ftp_login, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'ct_ftp_cmd') AS m_ct_ftp_cmd, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'ct_srv_src') AS m_ct_srv_src, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'ct_srv_dst') AS m_ct_srv_dst, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'ct_dst_ltm') AS m_ct_dst_ltm, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'ct_src_ltm') AS m_ct_src_ltm, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'ct_src_dport_ltm') AS m_ct_src_dport_ltm, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'ct_dst_sport_ltm') AS m_ct_dst_sport_ltm, (SELECT CASE WHEN (lower(mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')) THEN mean END FROM flow_profile WHERE feature = 'ct_dst_src_ltm') AS m_ct_dst_src_ltm),
f AS (
  SELECT flow_id, processing_time,
         CASE WHEN dur IS NULL OR (lower(dur::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_dur, dur::DOUBLE) ELSE dur::DOUBLE END AS dur,
         CASE WHEN sbytes IS NULL OR (lower(sbytes::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_sbytes, sbytes::DOUBLE) ELSE sbytes::DOUBLE END AS sbytes,
         CASE WHEN dbytes IS NULL OR (lower(dbytes::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_dbytes, dbytes::DOUBLE) ELSE dbytes::DOUBLE END AS dbytes,
         CASE WHEN sttl IS NULL OR (lower(sttl::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_sttl, sttl::DOUBLE) ELSE sttl::DOUBLE END AS sttl,
         CASE WHEN dttl IS NULL OR (lower(dttl::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_dttl, dttl::DOUBLE) ELSE dttl::DOUBLE END AS dttl,
         CASE WHEN sloss IS NULL OR (lower(sloss::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_sloss, sloss::DOUBLE) ELSE sloss::DOUBLE END AS sloss,
         CASE WHEN dloss IS NULL OR (lower(dloss::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_dloss, dloss::DOUBLE) ELSE dloss::DOUBLE END AS dloss,
         CASE WHEN sload IS NULL OR (lower(sload::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_sload, sload::DOUBLE) ELSE sload::DOUBLE END AS sload,
         CASE WHEN dload IS NULL OR (lower(dload::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_dload, dload::DOUBLE) ELSE dload::DOUBLE END AS dload,
         CASE WHEN spkts IS NULL OR (lower(spkts::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_spkts, spkts::DOUBLE) ELSE spkts::DOUBLE END AS spkts,
         CASE WHEN dpkts IS NULL OR (lower(dpkts::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_dpkts, dpkts::DOUBLE) ELSE dpkts::DOUBLE END AS dpkts,
         CASE WHEN swin IS NULL OR (lower(swin::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_swin, swin::DOUBLE) ELSE swin::DOUBLE END AS swin,
         CASE WHEN dwin IS NULL OR (lower(dwin::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_dwin, dwin::DOUBLE) ELSE dwin::DOUBLE END AS dwin,
         CASE WHEN stcpb IS NULL OR (lower(stcpb::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_stcpb, stcpb::DOUBLE) ELSE stcpb::DOUBLE END AS stcpb,
         CASE WHEN dtcpb IS NULL OR (lower(dtcpb::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_dtcpb, dtcpb::DOUBLE) ELSE dtcpb::DOUBLE END AS dtcpb,
         CASE WHEN smeansz IS NULL OR (lower(smeansz::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_smeansz, smeansz::DOUBLE) ELSE smeansz::DOUBLE END AS smeansz,
         CASE WHEN dmeansz IS NULL OR (lower(dmeansz::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_dmeansz, dmeansz::DOUBLE) ELSE dmeansz::DOUBLE END AS dmeansz,
         CASE WHEN trans_depth IS NULL OR (lower(trans_depth::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_trans_depth, trans_depth::DOUBLE) ELSE trans_depth::DOUBLE END AS trans_depth,
         CASE WHEN res_bdy_len IS NULL OR (lower(res_bdy_len::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_res_bdy_len, res_bdy_len::DOUBLE) ELSE res_bdy_len::DOUBLE END AS res_bdy_len,
         CASE WHEN sjit IS NULL OR (lower(sjit::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_sjit, sjit::DOUBLE) ELSE sjit::DOUBLE END AS sjit,
         CASE WHEN djit IS NULL OR (lower(djit::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_djit, djit::DOUBLE) ELSE djit::DOUBLE END AS djit,
         CASE WHEN stime IS NULL OR (lower(stime::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_stime, stime::DOUBLE) ELSE stime::DOUBLE END AS stime,
         CASE WHEN ltime IS NULL OR (lower(ltime::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_ltime, ltime::DOUBLE) ELSE ltime::DOUBLE END AS ltime,
         CASE WHEN sintpkt IS NULL OR (lower(sintpkt::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_sintpkt, sintpkt::DOUBLE) ELSE sintpkt::DOUBLE END AS sintpkt,
         CASE WHEN dintpkt IS NULL OR (lower(dintpkt::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_dintpkt, dintpkt::DOUBLE) ELSE dintpkt::DOUBLE END AS dintpkt,
         CASE WHEN tcprtt IS NULL OR (lower(tcprtt::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_tcprtt, tcprtt::DOUBLE) ELSE tcprtt::DOUBLE END AS tcprtt,
         CASE WHEN synack IS NULL OR (lower(synack::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_synack, synack::DOUBLE) ELSE synack::DOUBLE END AS synack,
         CASE WHEN ackdat IS NULL OR (lower(ackdat::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_ackdat, ackdat::DOUBLE) ELSE ackdat::DOUBLE END AS ackdat,
         CASE WHEN is_sm_ips_ports IS NULL OR (lower(is_sm_ips_ports::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_is_sm_ips_ports, is_sm_ips_ports::DOUBLE) ELSE is_sm_ips_ports::DOUBLE END AS is_sm_ips_ports,
         CASE WHEN ct_state_ttl IS NULL OR (lower(ct_state_ttl::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_ct_state_ttl, ct_state_ttl::DOUBLE) ELSE ct_state_ttl::DOUBLE END AS ct_state_ttl,
         CASE WHEN ct_flw_http_mthd IS NULL OR (lower(ct_flw_http_mthd::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_ct_flw_http_mthd, ct_flw_http_mthd::DOUBLE) ELSE ct_flw_http_mthd::DOUBLE END AS ct_flw_http_mthd,
         CASE WHEN is_ftp_login IS NULL OR (lower(is_ftp_login::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_is_ftp_login, is_ftp_login::DOUBLE) ELSE is_ftp_login::DOUBLE END AS is_ftp_login,
         CASE WHEN ct_ftp_cmd IS NULL OR (lower(ct_ftp_cmd::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_ct_ftp_cmd, ct_ftp_cmd::DOUBLE) ELSE ct_ftp_cmd::DOUBLE END AS ct_ftp_cmd,
         CASE WHEN ct_srv_src IS NULL OR (lower(ct_srv_src::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_ct_srv_src, ct_srv_src::DOUBLE) ELSE ct_srv_src::DOUBLE END AS ct_srv_src,
         CASE WHEN ct_srv_dst IS NULL OR (lower(ct_srv_dst::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_ct_srv_dst, ct_srv_dst::DOUBLE) ELSE ct_srv_dst::DOUBLE END AS ct_srv_dst,
         CASE WHEN ct_dst_ltm IS NULL OR (lower(ct_dst_ltm::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_ct_dst_ltm, ct_dst_ltm::DOUBLE) ELSE ct_dst_ltm::DOUBLE END AS ct_dst_ltm,
         CASE WHEN ct_src_ltm IS NULL OR (lower(ct_src_ltm::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_ct_src_ltm, ct_src_ltm::DOUBLE) ELSE ct_src_ltm::DOUBLE END AS ct_src_ltm,
         CASE WHEN ct_src_dport_ltm IS NULL OR (lower(ct_src_dport_ltm::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_ct_src_dport_ltm, ct_src_dport_ltm::DOUBLE) ELSE ct_src_dport_ltm::DOUBLE END AS ct_src_dport_ltm,
         CASE WHEN ct_dst_sport_ltm IS NULL OR (lower(ct_dst_sport_ltm::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_ct_dst_sport_ltm, ct_dst_sport_ltm::DOUBLE) ELSE ct_dst_sport_ltm::DOUBLE END AS ct_dst_sport_ltm,
         CASE WHEN ct_dst_src_ltm IS NULL OR (lower(ct_dst_src_ltm::DOUBLE::DOUBLE::VARCHAR) = 'nan') THEN coalesce(p.m_ct_dst_src_ltm, ct_dst_src_ltm::DOUBLE) ELSE ct_dst_src_ltm::DOUBLE END AS ct_dst_src_ltm
  FROM flow_lake, p WHERE flow_id IS NOT NULL
),
d AS (
  SELECT *,
         sbytes + dbytes AS bytes_total,
         spkts + dpkts AS pkts_total,
         CASE WHEN dbytes + 1 <> 0 THEN sbytes / (dbytes + 1) END AS byte_ratio,
         CASE WHEN dpkts + 1 <> 0 THEN spkts / (dpkts + 1) END AS pkt_ratio,
         CASE WHEN dload + 1 <> 0 THEN sload / (dload + 1) END AS load_ratio,
         abs(sttl - dttl) AS ttl_diff,
         sjit + djit AS jit_total,
         smeansz + dmeansz AS mean_size_total
  FROM f
)
SELECT flow_id, processing_time,
       coalesce(CASE WHEN isfinite(dur) THEN dur END, 0.0) AS dur,
       coalesce(CASE WHEN isfinite(sbytes) THEN sbytes END, 0.0) AS sbytes,
       coalesce(CASE WHEN isfinite(dbytes) THEN dbytes END, 0.0) AS dbytes,
       coalesce(CASE WHEN isfinite(sttl) THEN sttl END, 0.0) AS sttl,
       coalesce(CASE WHEN isfinite(dttl) THEN dttl END, 0.0) AS dttl,
       coalesce(CASE WHEN isfinite(sloss) THEN sloss END, 0.0) AS sloss,
       coalesce(CASE WHEN isfinite(dloss) THEN dloss END, 0.0) AS dloss,
       coalesce(CASE WHEN isfinite(sload) THEN sload END, 0.0) AS sload,
       coalesce(CASE WHEN isfinite(dload) THEN dload END, 0.0) AS dload,
       coalesce(CASE WHEN isfinite(spkts) THEN spkts END, 0.0) AS spkts,
       coalesce(CASE WHEN isfinite(dpkts) THEN dpkts END, 0.0) AS dpkts,
       coalesce(CASE WHEN isfinite(swin) THEN swin END, 0.0) AS swin,
       coalesce(CASE WHEN isfinite(dwin) THEN dwin END, 0.0) AS dwin,
       coalesce(CASE WHEN isfinite(stcpb) THEN stcpb END, 0.0) AS stcpb,
       coalesce(CASE WHEN isfinite(dtcpb) THEN dtcpb END, 0.0) AS dtcpb,
       coalesce(CASE WHEN isfinite(smeansz) THEN smeansz END, 0.0) AS smeansz,
       coalesce(CASE WHEN isfinite(dmeansz) THEN dmeansz END, 0.0) AS dmeansz,
       coalesce(CASE WHEN isfinite(trans_depth) THEN trans_depth END, 0.0) AS trans_depth,
       coalesce(CASE WHEN isfinite(res_bdy_len) THEN res_bdy_len END, 0.0) AS res_bdy_len,
       coalesce(CASE WHEN isfinite(sjit) THEN sjit END, 0.0) AS sjit,
       coalesce(CASE WHEN isfinite(djit) THEN djit END, 0.0) AS djit,
       coalesce(CASE WHEN isfinite(stime) THEN stime END, 0.0) AS stime,
       coalesce(CASE WHEN isfinite(ltime) THEN ltime END, 0.0) AS ltime,
       coalesce(CASE WHEN isfinite(sintpkt) THEN sintpkt END, 0.0) AS sintpkt,
       coalesce(CASE WHEN isfinite(dintpkt) THEN dintpkt END, 0.0) AS dintpkt,
       coalesce(CASE WHEN isfinite(tcprtt) THEN tcprtt END, 0.0) AS tcprtt,
       coalesce(CASE WHEN isfinite(synack) THEN synack END, 0.0) AS synack,
       coalesce(CASE WHEN isfinite(ackdat) THEN ackdat END, 0.0) AS ackdat,
       coalesce(CASE WHEN isfinite(is_sm_ips_ports) THEN is_sm_ips_ports END, 0.0) AS is_sm_ips_ports,
       coalesce(CASE WHEN isfinite(ct_state_ttl) THEN ct_state_ttl END, 0.0) AS ct_state_ttl,
       coalesce(CASE WHEN isfinite(ct_flw_http_mthd) THEN ct_flw_http_mthd END, 0.0) AS ct_flw_http_mthd,
       coalesce(CASE WHEN isfinite(is_ftp_login) THEN is_ftp_login END, 0.0) AS is_ftp_login,
       coalesce(CASE WHEN isfinite(ct_ftp_cmd) THEN ct_ftp_cmd END, 0.0) AS ct_ftp_cmd,
       coalesce(CASE WHEN isfinite(ct_srv_src) THEN ct_srv_src END, 0.0) AS ct_srv_src,
       coalesce(CASE WHEN isfinite(ct_srv_dst) THEN ct_srv_dst END, 0.0) AS ct_srv_dst,
       coalesce(CASE WHEN isfinite(ct_dst_ltm) THEN ct_dst_ltm END, 0.0) AS ct_dst_ltm,
       coalesce(CASE WHEN isfinite(ct_src_ltm) THEN ct_src_ltm END, 0.0) AS ct_src_ltm,
       coalesce(CASE WHEN isfinite(ct_src_dport_ltm) THEN ct_src_dport_ltm END, 0.0) AS ct_src_dport_ltm,
       coalesce(CASE WHEN isfinite(ct_dst_sport_ltm) THEN ct_dst_sport_ltm END, 0.0) AS ct_dst_sport_ltm,
       coalesce(CASE WHEN isfinite(ct_dst_src_ltm) THEN ct_dst_src_ltm END, 0.0) AS ct_dst_src_ltm,
       coalesce(CASE WHEN isfinite(bytes_total) THEN bytes_total END, 0.0) AS bytes_total,
       coalesce(CASE WHEN isfinite(pkts_total) THEN pkts_total END, 0.0) AS pkts_total,
       coalesce(CASE WHEN isfinite(byte_ratio) THEN byte_ratio END, 0.0) AS byte_ratio,
       coalesce(CASE WHEN isfinite(pkt_ratio) THEN pkt_ratio END, 0.0) AS pkt_ratio,
       coalesce(CASE WHEN isfinite(load_ratio) THEN load_ratio END, 0.0) AS load_ratio,
       coalesce(CASE WHEN isfinite(ttl_diff) THEN ttl_diff END, 0.0) AS ttl_diff,
       coalesce(CASE WHEN isfinite(jit_total) THEN jit_total END, 0.0) AS jit_total,
       coalesce(CASE WHEN isfinite(mean_size_total) THEN mean_size_total END, 0.0) AS mean_size_total
FROM d
