-- Share of drifting features per landing day.
WITH f AS (
  SELECT date,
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
),
m AS (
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
),
long AS (UNPIVOT (SELECT date, dur, sbytes, dbytes, sttl, dttl, sloss, dloss, sload, dload, spkts, dpkts, swin, dwin, stcpb, dtcpb, smeansz, dmeansz, trans_depth, res_bdy_len, sjit, djit, stime, ltime, sintpkt, dintpkt, tcprtt, synack, ackdat, is_sm_ips_ports, ct_state_ttl, ct_flw_http_mthd, is_ftp_login, ct_ftp_cmd, ct_srv_src, ct_srv_dst, ct_dst_ltm, ct_src_ltm, ct_src_dport_ltm, ct_dst_sport_ltm, ct_dst_src_ltm, bytes_total, pkts_total, byte_ratio, pkt_ratio, load_ratio, ttl_diff, jit_total, mean_size_total FROM m) ON dur, sbytes, dbytes, sttl, dttl, sloss, dloss, sload, dload, spkts, dpkts, swin, dwin, stcpb, dtcpb, smeansz, dmeansz, trans_depth, res_bdy_len, sjit, djit, stime, ltime, sintpkt, dintpkt, tcprtt, synack, ackdat, is_sm_ips_ports, ct_state_ttl, ct_flw_http_mthd, is_ftp_login, ct_ftp_cmd, ct_srv_src, ct_srv_dst, ct_dst_ltm, ct_src_ltm, ct_src_dport_ltm, ct_dst_sport_ltm, ct_dst_src_ltm, bytes_total, pkts_total, byte_ratio, pkt_ratio, load_ratio, ttl_diff, jit_total, mean_size_total INTO NAME feature VALUE v),
cur_vals AS (SELECT date, feature, v FROM long
             WHERE lower(v::VARCHAR) NOT IN ('nan', 'inf', '-inf')),
windows AS (SELECT DISTINCT date FROM flow_lake),
mean_t AS (
  SELECT c.date, c.feature, avg(c.v) AS current_mean,
         abs(p.mean - avg(c.v)) / (abs(p.mean) + 1e-8) AS rel_change
  FROM cur_vals c JOIN flow_profile p USING (feature)
  WHERE lower(p.mean::VARCHAR) NOT IN ('nan', 'inf', '-inf')
  GROUP BY c.date, c.feature, p.mean
),
cur AS (SELECT date, feature, v, count(*) AS c FROM cur_vals GROUP BY ALL),
mm AS (SELECT date, feature, sum(c) AS m FROM cur GROUP BY ALL),
bc AS (SELECT feature, v, count(*) AS b FROM (SELECT feature, unnest(sample) AS v FROM flow_profile) GROUP BY ALL),
nn AS (SELECT feature, sum(b) AS n FROM bc GROUP BY ALL),
merged AS (
  SELECT date, feature, v, sum(c) AS c, sum(b) AS b FROM (
    SELECT date, feature, v, c, 0 AS b FROM cur
    UNION ALL
    SELECT mm.date, bc.feature, bc.v, 0, bc.b FROM bc JOIN mm USING (feature))
  GROUP BY ALL
),
cum AS (
  SELECT *, sum(c) OVER w AS cc, sum(b) OVER w AS cb FROM merged
  WINDOW w AS (PARTITION BY date, feature ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
dd AS (
  SELECT date, feature, max(abs(cb / n - cc / m)) AS d
  FROM cum JOIN mm USING (date, feature) JOIN nn USING (feature) GROUP BY ALL
),
ks0 AS (
  SELECT mm.date, mm.feature, mm.m, nn.n,
         coalesce(nn.n, 0) < 10 OR mm.m < 10 AS small, dd.d
  FROM mm JOIN (SELECT feature FROM flow_profile) USING (feature)
  LEFT JOIN nn USING (feature) LEFT JOIN dd USING (date, feature)
),
ks1 AS (SELECT *, d * sqrt(n * m / (n + m)) AS lam FROM ks0),
ks_t AS (
  SELECT date, feature, CASE WHEN small THEN NULL ELSE d END AS d,
         CASE WHEN small THEN 1.0
              WHEN lam <= 0 THEN 1.0
              WHEN lam < 1.0 THEN least(greatest(1.0 - sqrt(2 * pi()) / lam * list_sum(list_transform(range(1, 101),
                   lambda k: exp(-(2.0 * k - 1) * (2.0 * k - 1) * pi() * pi() / (8.0 * lam * lam)))), 0.0), 1.0)
              ELSE least(greatest(2.0 * list_sum(list_transform(range(1, 101),
                   lambda k: pow(-1.0, k - 1) * exp(-2.0 * k * k * lam * lam))), 0.0), 1.0) END AS p_value
  FROM ks1
),
edges AS (
  SELECT feature,
         CASE WHEN smin = smax THEN smin - 0.5 ELSE smin END AS lo,
         CASE WHEN smin = smax THEN smax + 0.5 ELSE smax END AS hi
  FROM (SELECT feature, list_min(sample) AS smin, list_max(sample) AS smax FROM flow_profile
        WHERE len(sample) > 0)
),
binned_base AS (
  SELECT e.feature, (SELECT count(*) FROM range(1, 10) t(i) WHERE s.v >= e.lo + i * ((e.hi - e.lo) / 10.0)) AS bin
  FROM (SELECT feature, unnest(sample) AS v FROM flow_profile) s JOIN edges e USING (feature)
  WHERE s.v >= e.lo AND s.v <= e.hi
),
pb AS (SELECT feature, bin, count(*) AS nb FROM binned_base GROUP BY ALL),
tb AS (SELECT feature, sum(nb) AS tb FROM pb GROUP BY ALL),
cur_e AS (SELECT c.date, c.feature, c.v, e.lo, e.hi FROM cur_vals c JOIN edges e USING (feature)),
oor AS (SELECT date, feature, count(*) FILTER (WHERE v < lo OR v > hi) AS out_of_range FROM cur_e GROUP BY ALL),
qb AS (
  SELECT date, feature, (SELECT count(*) FROM range(1, 10) t(i) WHERE v >= lo + i * ((hi - lo) / 10.0)) AS bin,
         count(*) AS nq
  FROM cur_e WHERE v >= lo AND v <= hi GROUP BY ALL
),
tq AS (SELECT date, feature, sum(nq) AS tq FROM qb GROUP BY ALL),
grid AS (SELECT w.date, e.feature, b.bin FROM windows w, edges e, (SELECT range AS bin FROM range(0, 10)) b),
terms AS (
  SELECT g.date, g.feature,
         coalesce(pb.nb, 0) / tb.tb AS p, coalesce(qb.nq, 0) / tq.tq AS q, tb.tb, tq.tq
  FROM grid g LEFT JOIN pb USING (feature, bin) LEFT JOIN qb USING (date, feature, bin)
  LEFT JOIN tb USING (feature) LEFT JOIN tq USING (date, feature)
),
psi_t AS (
  SELECT t.date, t.feature,
         CASE WHEN coalesce(max(t.tb), 0) = 0 OR coalesce(max(t.tq), 0) = 0 THEN 0.0
              ELSE sum((p - q) * ln((p + 1e-8) / (q + 1e-8))) END AS psi,
         coalesce(max(o.out_of_range), 0)::BIGINT AS out_of_range
  FROM terms t LEFT JOIN oor o USING (date, feature) GROUP BY t.date, t.feature
),
evaluated AS (SELECT date, feature FROM cur_vals GROUP BY ALL HAVING count(*) >= 50),
votes_t AS (
  SELECT e.date, e.feature,
         (coalesce(mt.rel_change > 0.2, false)::INTEGER + coalesce(kt.p_value < 0.05, false)::INTEGER
          + coalesce(pt.psi > 0.2, false)::INTEGER) AS votes
  FROM evaluated e LEFT JOIN mean_t mt USING (date, feature) LEFT JOIN ks_t kt USING (date, feature)
  LEFT JOIN psi_t pt USING (date, feature)
),
score_t AS (
  SELECT w.date, coalesce(count(v.feature), 0)::INTEGER AS evaluated,
         coalesce(count(v.feature) FILTER (WHERE v.votes >= 2), 0)::INTEGER AS drifted
  FROM windows w LEFT JOIN votes_t v USING (date) GROUP BY w.date
),
score_f AS (
  SELECT date, evaluated, drifted,
         CASE WHEN evaluated = 0 THEN 0.0 ELSE drifted / (evaluated + 1e-8) END AS score
  FROM score_t
)
SELECT date, evaluated, drifted, score, score > 0.4 AS drift FROM score_f
