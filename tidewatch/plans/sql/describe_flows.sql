-- Sixteen-field text of every raw flow, values rounded half up to 2 decimals (missing as 0.00).
SELECT flow_id, 'Network flow: ' || 'duration ' || ((CASE WHEN coalesce(CASE WHEN lower(dur::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN dur::DOUBLE ELSE 0.0 END, 0.0) < 0 THEN -1 ELSE 1 END) * floor(printf('%.20f', abs(coalesce(CASE WHEN lower(dur::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN dur::DOUBLE ELSE 0.0 END, 0.0)))::DECIMAL(38,20) * 100 + 0.5) / 100)::DECIMAL(38,2)::VARCHAR || ', ' || 'source bytes ' || ((CASE WHEN coalesce(CASE WHEN lower(sbytes::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN sbytes::DOUBLE ELSE 0.0 END, 0.0) < 0 THEN -1 ELSE 1 END) * floor(printf('%.20f', abs(coalesce(CASE WHEN lower(sbytes::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN sbytes::DOUBLE ELSE 0.0 END, 0.0)))::DECIMAL(38,20) * 100 + 0.5) / 100)::DECIMAL(38,2)::VARCHAR || ', ' || 'destination bytes ' || ((CASE WHEN coalesce(CASE WHEN lower(dbytes::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN dbytes::DOUBLE ELSE 0.0 END, 0.0) < 0 THEN -1 ELSE 1 END) * floor(printf('%.20f', abs(coalesce(CASE WHEN lower(dbytes::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN dbytes::DOUBLE ELSE 0.0 END, 0.0)))::DECIMAL(38,20) * 100 + 0.5) / 100)::DECIMAL(38,2)::VARCHAR || ', ' || 'source packets ' || ((CASE WHEN coalesce(CASE WHEN lower(spkts::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN spkts::DOUBLE ELSE 0.0 END, 0.0) < 0 THEN -1 ELSE 1 END) * floor(printf('%.20f', abs(coalesce(CASE WHEN lower(spkts::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN spkts::DOUBLE ELSE 0.0 END, 0.0)))::DECIMAL(38,20) * 100 + 0.5) / 100)::DECIMAL(38,2)::VARCHAR || ', ' || 'destination packets ' || ((CASE WHEN coalesce(CASE WHEN lower(dpkts::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN dpkts::DOUBLE ELSE 0.0 END, 0.0) < 0 THEN -1 ELSE 1 END) * floor(printf('%.20f', abs(coalesce(CASE WHEN lower(dpkts::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN dpkts::DOUBLE ELSE 0.0 END, 0.0)))::DECIMAL(38,20) * 100 + 0.5) / 100)::DECIMAL(38,2)::VARCHAR || ', ' || 'source ttl ' || ((CASE WHEN coalesce(CASE WHEN lower(sttl::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN sttl::DOUBLE ELSE 0.0 END, 0.0) < 0 THEN -1 ELSE 1 END) * floor(printf('%.20f', abs(coalesce(CASE WHEN lower(sttl::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN sttl::DOUBLE ELSE 0.0 END, 0.0)))::DECIMAL(38,20) * 100 + 0.5) / 100)::DECIMAL(38,2)::VARCHAR || ', ' || 'destination ttl ' || ((CASE WHEN coalesce(CASE WHEN lower(dttl::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN dttl::DOUBLE ELSE 0.0 END, 0.0) < 0 THEN -1 ELSE 1 END) * floor(printf('%.20f', abs(coalesce(CASE WHEN lower(dttl::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN dttl::DOUBLE ELSE 0.0 END, 0.0)))::DECIMAL(38,20) * 100 + 0.5) / 100)::DECIMAL(38,2)::VARCHAR || ', ' || 'source load ' || ((CASE WHEN coalesce(CASE WHEN lower(sload::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN sload::DOUBLE ELSE 0.0 END, 0.0) < 0 THEN -1 ELSE 1 END) * floor(printf('%.20f', abs(coalesce(CASE WHEN lower(sload::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN sload::DOUBLE ELSE 0.0 END, 0.0)))::DECIMAL(38,20) * 100 + 0.5) / 100)::DECIMAL(38,2)::VARCHAR || ', ' || 'destination load ' || ((CASE WHEN coalesce(CASE WHEN lower(dload::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN dload::DOUBLE ELSE 0.0 END, 0.0) < 0 THEN -1 ELSE 1 END) * floor(printf('%.20f', abs(coalesce(CASE WHEN lower(dload::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN dload::DOUBLE ELSE 0.0 END, 0.0)))::DECIMAL(38,20) * 100 + 0.5) / 100)::DECIMAL(38,2)::VARCHAR || ', ' || 'tcp round trip time ' || ((CASE WHEN coalesce(CASE WHEN lower(tcprtt::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN tcprtt::DOUBLE ELSE 0.0 END, 0.0) < 0 THEN -1 ELSE 1 END) * floor(printf('%.20f', abs(coalesce(CASE WHEN lower(tcprtt::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN tcprtt::DOUBLE ELSE 0.0 END, 0.0)))::DECIMAL(38,20) * 100 + 0.5) / 100)::DECIMAL(38,2)::VARCHAR || ', ' || 'synack ' || ((CASE WHEN coalesce(CASE WHEN lower(synack::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN synack::DOUBLE ELSE 0.0 END, 0.0) < 0 THEN -1 ELSE 1 END) * floor(printf('%.20f', abs(coalesce(CASE WHEN lower(synack::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN synack::DOUBLE ELSE 0.0 END, 0.0)))::DECIMAL(38,20) * 100 + 0.5) / 100)::DECIMAL(38,2)::VARCHAR || ', ' || 'ackdat ' || ((CASE WHEN coalesce(CASE WHEN lower(ackdat::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN ackdat::DOUBLE ELSE 0.0 END, 0.0) < 0 THEN -1 ELSE 1 END) * floor(printf('%.20f', abs(coalesce(CASE WHEN lower(ackdat::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN ackdat::DOUBLE ELSE 0.0 END, 0.0)))::DECIMAL(38,20) * 100 + 0.5) / 100)::DECIMAL(38,2)::VARCHAR || ', ' || 'source jitter ' || ((CASE WHEN coalesce(CASE WHEN lower(sjit::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN sjit::DOUBLE ELSE 0.0 END, 0.0) < 0 THEN -1 ELSE 1 END) * floor(printf('%.20f', abs(coalesce(CASE WHEN lower(sjit::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN sjit::DOUBLE ELSE 0.0 END, 0.0)))::DECIMAL(38,20) * 100 + 0.5) / 100)::DECIMAL(38,2)::VARCHAR || ', ' || 'destination jitter ' || ((CASE WHEN coalesce(CASE WHEN lower(djit::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN djit::DOUBLE ELSE 0.0 END, 0.0) < 0 THEN -1 ELSE 1 END) * floor(printf('%.20f', abs(coalesce(CASE WHEN lower(djit::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN djit::DOUBLE ELSE 0.0 END, 0.0)))::DECIMAL(38,20) * 100 + 0.5) / 100)::DECIMAL(38,2)::VARCHAR || ', ' || 'source mean packet size ' || ((CASE WHEN coalesce(CASE WHEN lower(smeansz::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN smeansz::DOUBLE ELSE 0.0 END, 0.0) < 0 THEN -1 ELSE 1 END) * floor(printf('%.20f', abs(coalesce(CASE WHEN lower(smeansz::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN smeansz::DOUBLE ELSE 0.0 END, 0.0)))::DECIMAL(38,20) * 100 + 0.5) / 100)::DECIMAL(38,2)::VARCHAR || ', ' || 'destination mean packet size ' || ((CASE WHEN coalesce(CASE WHEN lower(dmeansz::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN dmeansz::DOUBLE ELSE 0.0 END, 0.0) < 0 THEN -1 ELSE 1 END) * floor(printf('%.20f', abs(coalesce(CASE WHEN lower(dmeansz::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN dmeansz::DOUBLE ELSE 0.0 END, 0.0)))::DECIMAL(38,20) * 100 + 0.5) / 100)::DECIMAL(38,2)::VARCHAR AS text
FROM flow_records
