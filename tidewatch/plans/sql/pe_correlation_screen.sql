-- Absolute Pearson pairs among executable features whose absolute correlations sum above 1.5.
WITH lab AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS rn FROM pe_records)
  WHERE rn <= 25000 AND label IN (0, 1)
),
z AS (
  SELECT coalesce(CASE WHEN lower(general.size::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN general.size::DOUBLE END, 0.0) AS general_size,
       coalesce(CASE WHEN lower(general.vsize::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN general.vsize::DOUBLE END, 0.0) AS general_vsize,
       coalesce(CASE WHEN lower(general.has_debug::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN general.has_debug::DOUBLE END, 0.0) AS general_has_debug,
       coalesce(CASE WHEN lower(general.exports::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN general.exports::DOUBLE END, 0.0) AS general_exports,
       coalesce(CASE WHEN lower(general.imports::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN general.imports::DOUBLE END, 0.0) AS general_imports,
       coalesce(CASE WHEN lower(general.has_relocations::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN general.has_relocations::DOUBLE END, 0.0) AS general_has_relocations,
       coalesce(CASE WHEN lower(general.has_resources::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN general.has_resources::DOUBLE END, 0.0) AS general_has_resources,
       coalesce(CASE WHEN lower(general.has_signature::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN general.has_signature::DOUBLE END, 0.0) AS general_has_signature,
       coalesce(CASE WHEN lower(general.has_tls::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN general.has_tls::DOUBLE END, 0.0) AS general_has_tls,
       coalesce(CASE WHEN lower(general.symbols::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN general.symbols::DOUBLE END, 0.0) AS general_symbols,
       coalesce(CASE WHEN lower(header.coff.timestamp::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN header.coff.timestamp::DOUBLE END, 0.0) AS header_coff_timestamp,
       coalesce(CASE WHEN lower(header.optional.major_image_version::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN header.optional.major_image_version::DOUBLE END, 0.0) AS header_optional_major_image_version,
       coalesce(CASE WHEN lower(header.optional.minor_image_version::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN header.optional.minor_image_version::DOUBLE END, 0.0) AS header_optional_minor_image_version,
       coalesce(CASE WHEN lower(header.optional.major_linker_version::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN header.optional.major_linker_version::DOUBLE END, 0.0) AS header_optional_major_linker_version,
       coalesce(CASE WHEN lower(header.optional.minor_linker_version::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN header.optional.minor_linker_version::DOUBLE END, 0.0) AS header_optional_minor_linker_version,
       coalesce(CASE WHEN lower(header.optional.major_operating_system_version::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN header.optional.major_operating_system_version::DOUBLE END, 0.0) AS header_optional_major_operating_system_version,
       coalesce(CASE WHEN lower(header.optional.minor_operating_system_version::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN header.optional.minor_operating_system_version::DOUBLE END, 0.0) AS header_optional_minor_operating_system_version,
       coalesce(CASE WHEN lower(header.optional.major_subsystem_version::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN header.optional.major_subsystem_version::DOUBLE END, 0.0) AS header_optional_major_subsystem_version,
       coalesce(CASE WHEN lower(header.optional.minor_subsystem_version::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN header.optional.minor_subsystem_version::DOUBLE END, 0.0) AS header_optional_minor_subsystem_version,
       coalesce(CASE WHEN lower(header.optional.sizeof_code::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN header.optional.sizeof_code::DOUBLE END, 0.0) AS header_optional_sizeof_code,
       coalesce(CASE WHEN lower(header.optional.sizeof_headers::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN header.optional.sizeof_headers::DOUBLE END, 0.0) AS header_optional_sizeof_headers,
       coalesce(CASE WHEN lower(header.optional.sizeof_heap_commit::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN header.optional.sizeof_heap_commit::DOUBLE END, 0.0) AS header_optional_sizeof_heap_commit
  FROM lab
),
pr AS (
  
SELECT 'general_size' AS a, 'general_size' AS b, CASE WHEN var_pop(general_size) > 0 AND var_pop(general_size) > 0 THEN corr(general_size, general_size) END AS r FROM z  UNION ALL SELECT 'general_size' AS a, 'general_vsize' AS b, CASE WHEN var_pop(general_size) > 0 AND var_pop(general_vsize) > 0 THEN corr(general_size, general_vsize) END AS r FROM z  UNION ALL SELECT 'general_size' AS a, 'general_has_debug' AS b, CASE WHEN var_pop(general_size) > 0 AND var_pop(general_has_debug) > 0 THEN corr(general_size, general_has_debug) END AS r FROM z  UNION ALL SELECT 'general_size' AS a, 'general_exports' AS b, CASE WHEN var_pop(general_size) > 0 AND var_pop(general_exports) > 0 THEN corr(general_size, general_exports) END AS r FROM z  UNION ALL SELECT 'general_size' AS a, 'general_imports' AS b, CASE WHEN var_pop(general_size) > 0 AND var_pop(general_imports) > 0 THEN corr(general_size, general_imports) END AS r FROM z  UNION ALL SELECT 'general_size' AS a, 'general_has_relocations' AS b, CASE WHEN var_pop(general_size) > 0 AND var_pop(general_has_relocations) > 0 THEN corr(general_size, general_has_relocations) END AS r FROM z  UNION ALL SELECT 'general_size' AS a, 'general_has_resources' AS b, CASE WHEN var_pop(general_size) > 0 AND var_pop(general_has_resources) > 0 THEN corr(general_size, general_has_resources) END AS r FROM z  UNION ALL SELECT 'general_size' AS a, 'general_has_signature' AS b, CASE WHEN var_pop(general_size) > 0 AND var_pop(general_has_signature) > 0 THEN corr(general_size, general_has_signature) END AS r FROM z  UNION ALL SELECT 'general_size' AS a, 'general_has_tls' AS b, CASE WHEN var_pop(general_size) > 0 AND var_pop(general_has_tls) > 0 THEN corr(general_size, general_has_tls) END AS r FROM z  UNION ALL SELECT 'general_size' AS a, 'general_symbols' AS b, CASE WHEN var_pop(general_size) > 0 AND var_pop(general_symbols) > 0 THEN corr(general_size, general_symbols) END AS r FROM z  UNION ALL SELECT 'general_size' AS a, 'header_coff_timestamp' AS b, CASE WHEN var_pop(general_size) > 0 AND var_pop(header_coff_timestamp) > 0 THEN corr(general_size, header_coff_timestamp) END AS r FROM z  UNION ALL SELECT 'general_size' AS a, 'header_optional_major_image_version' AS b, CASE WHEN var_pop(general_size) > 0 AND var_pop(header_optional_major_image_version) > 0 THEN corr(general_size, header_optional_major_image_version) END AS r FROM z  UNION ALL SELECT 'general_size' AS a, 'header_optional_minor_image_version' AS b, CASE WHEN var_pop(general_size) > 0 AND var_pop(header_optional_minor_image_version) > 0 THEN corr(general_size, header_optional_minor_image_version) END AS r FROM z  UNION ALL SELECT 'general_size' AS a, 'header_optional_major_linker_version' AS b, CASE WHEN var_pop(general_size) > 0 AND var_pop(header_optional_major_linker_version) > 0 THEN corr(general_size, header_optional_major_linker_version) END AS r FROM z  UNION ALL SELECT 'general_size' AS a, 'header_optional_minor_linker_version' AS b, CASE WHEN var_pop(general_size) > 0 AND var_pop(header_optional_minor_linker_version) > 0 THEN corr(general_size, header_optional_minor_linker_version) END AS r FROM z  UNION ALL SELECT 'general_size' AS a, 'header_optional_major_operating_system_version' AS b, CASE WHEN var_pop(general_size) > 0 AND var_pop(header_optional_major_operating_system_version) > 0 THEN corr(general_size, header_optional_major_operating_system_version) END AS r FROM z  UNION ALL SELECT 'general_size' AS a, 'header_optional_minor_operating_system_version' AS b, CASE WHEN var_pop(general_size) > 0 AND var_pop(header_optional_minor_operating_system_version) > 0 THEN corr(general_size, header_optional_minor_operating_system_version) END AS r FROM z  UNION ALL SELECT 'general_size' AS a, 'header_optional_major_subsystem_version' AS b, CASE WHEN var_pop(general_size) > 0 AND var_pop(header_optional_major_subsystem_version) > 0 THEN corr(general_size, header_optional_major_subsystem_version) END AS r FROM z  UNION ALL SELECT 'general_size' AS a, 'header_optional_minor_subsystem_version' AS b, CASE WHEN var_pop(general_size) > 0 AND var_pop(header_optional_minor_subsystem_version) > 0 THEN corr(general_size, header_optional_minor_subsystem_version) END AS r FROM z  UNION ALL SELECT 'general_size' AS a, 'header_optional_sizeof_code' AS b, CASE WHEN var_pop(general_size) > 0 AND var_pop(header_optional_sizeof_code) > 0 THEN corr(general_size, header_optional_sizeof_code) END AS r FROM z  UNION ALL SELECT 'general_size' AS a, 'header_optional_sizeof_headers' AS b, CASE WHEN var_pop(general_size) > 0 AND var_pop(header_optional_sizeof_headers) > 0 THEN corr(general_size, header_optional_sizeof_headers) END AS r FROM z  UNION ALL SELECT 'general_size' AS a, 'header_optional_sizeof_heap_commit' AS b, CASE WHEN var_pop(general_size) > 0 AND var_pop(header_optional_sizeof_heap_commit) > 0 THEN corr(general_size, header_optional_sizeof_heap_commit) END AS r FROM z  UNION ALL SELECT 'general_vsize' AS a, 'general_size' AS b, CASE WHEN var_pop(general_vsize) > 0 AND var_pop(general_size) > 0 THEN corr(general_vsize, general_size) END AS r FROM z  UNION ALL SELECT 'general_vsize' AS a, 'general_vsize' AS b, CASE WHEN var_pop(general_vsize) > 0 AND var_pop(general_vsize) > 0 THEN corr(general_vsize, general_vsize) END AS r FROM z  UNION ALL SELECT 'general_vsize' AS a, 'general_has_debug' AS b, CASE WHEN var_pop(general_vsize) > 0 AND var_pop(general_has_debug) > 0 THEN corr(general_vsize, general_has_debug) END AS r FROM z  UNION ALL SELECT 'general_vsize' AS a, 'general_exports' AS b, CASE WHEN var_pop(general_vsize) > 0 AND var_pop(general_exports) > 0 THEN corr(general_vsize, general_exports) END AS r FROM z  UNION ALL SELECT 'general_vsize' AS a, 'general_imports' AS b, CASE WHEN var_pop(general_vsize) > 0 AND var_pop(general_imports) > 0 THEN corr(general_vsize, general_imports) END AS r FROM z  UNION ALL SELECT 'general_vsize' AS a, 'general_has_relocations' AS b, CASE WHEN var_pop(general_vsize) > 0 AND var_pop(general_has_relocations) > 0 THEN corr(general_vsize, general_has_relocations) END AS r FROM z  UNION ALL SELECT 'general_vsize' AS a, 'general_has_resources' AS b, CASE WHEN var_pop(general_vsize) > 0 AND var_pop(general_has_resources) > 0 THEN corr(general_vsize, general_has_resources) END AS r FROM z  UNION ALL SELECT 'general_vsize' AS a, 'general_has_signature' AS b, CASE WHEN var_pop(general_vsize) > 0 AND var_pop(general_has_signature) > 0 THEN corr(general_vsize, general_has_signature) END AS r FROM z  UNION ALL SELECT 'general_vsize' AS a, 'general_has_tls' AS b, CASE WHEN var_pop(general_vsize) > 0 AND var_pop(general_has_tls) > 0 THEN corr(general_vsize, general_has_tls) END AS r FROM z  UNION ALL SELECT 'general_vsize' AS a, 'general_symbols' AS b, CASE WHEN var_pop(general_vsize) > 0 AND var_pop(general_symbols) > 0 THEN corr(general_vsize, general_symbols) END AS r FROM z  UNION ALL SELECT 'general_vsize' AS a, 'header_coff_timestamp' AS b, CASE WHEN var_pop(general_vsize) > 0 AND var_pop(header_coff_timestamp) > 0 THEN corr(general_vsize, header_coff_timestamp) END AS r FROM z  UNION ALL SELECT 'general_vsize' AS a, 'header_optional_major_image_version' AS b, CASE WHEN var_pop(general_vsize) > 0 AND var_pop(header_optional_major_image_version) > 0 THEN corr(general_vsize, header_optional_major_image_version) END AS r FROM z  UNION ALL SELECT 'general_vsize' AS a, 'header_optional_minor_image_version' AS b, CASE WHEN var_pop(general_vsize) > 0 AND var_pop(header_optional_minor_image_version) > 0 THEN corr(general_vsize, header_optional_minor_image_version) END AS r FROM z  UNION ALL SELECT 'general_vsize' AS a, 'header_optional_major_linker_version' AS b, CASE WHEN var_pop(general_vsize) > 0 AND var_pop(header_optional_major_linker_version) > 0 THEN corr(general_vsize, header_optional_major_linker_version) END AS r FROM z  UNION ALL SELECT 'general_vsize' AS a, 'header_optional_minor_linker_version' AS b, CASE WHEN var_pop(general_vsize) > 0 AND var_pop(header_optional_minor_linker_version) > 0 THEN corr(general_vsize, header_optional_minor_linker_version) END AS r FROM z  UNION ALL SELECT 'general_vsize' AS a, 'header_optional_major_operating_system_version' AS b, CASE WHEN var_pop(general_vsize) > 0 AND var_pop(header_optional_major_operating_system_version) > 0 THEN corr(general_vsize, header_optional_major_operating_system_version) END AS r FROM z  UNION ALL SELECT 'general_vsize' AS a, 'header_optional_minor_operating_system_version' AS b, CASE WHEN var_pop(general_vsize) > 0 AND var_pop(header_optional_minor_operating_system_version) > 0 THEN corr(general_vsize, header_optional_minor_operating_system_version) END AS r FROM z  UNION ALL SELECT 'general_vsize' AS a, 'header_optional_major_subsystem_version' AS b, CASE WHEN var_pop(general_vsize) > 0 AND var_pop(header_optional_major_subsystem_version) > 0 THEN corr(general_vsize, header_optional_major_subsystem_version) END AS r FROM z  UNION ALL SELECT 'general_vsize' AS a, 'header_optional_minor_subsystem_version' AS b, CASE WHEN var_pop(general_vsize) > 0 AND var_pop(header_optional_minor_subsystem_version) > 0 THEN corr(general_vsize, header_optional_minor_subsystem_version) END AS r FROM z  UNION ALL SELECT 'general_vsize' AS a, 'header_optional_sizeof_code' AS b, CASE WHEN var_pop(general_vsize) > 0 AND var_pop(header_optional_sizeof_code) > 0 THEN corr(general_vsize, header_optional_sizeof_code) END AS r FROM z  UNION ALL SELECT 'general_vsize' AS a, 'header_optional_sizeof_headers' AS b, CASE WHEN var_pop(general_vsize) > 0 AND var_pop(header_optional_sizeof_headers) > 0 THEN corr(general_vsize, header_optional_sizeof_headers) END AS r FROM z  UNION ALL SELECT 'general_vsize' AS a, 'header_optional_sizeof_heap_commit' AS b, CASE WHEN var_pop(general_vsize) > 0 AND var_pop(header_optional_sizeof_heap_commit) > 0 THEN corr(general_vsize, header_optional_sizeof_heap_commit) END AS r FROM z  UNION ALL SELECT 'general_has_debug' AS a, 'general_size' AS b, CASE WHEN var_pop(general_has_debug) > 0 AND var_pop(general_size) > 0 THEN corr(general_has_debug, general_size) END AS r FROM z  UNION ALL SELECT 'general_has_debug' AS a, 'general_vsize' AS b, CASE WHEN var_pop(general_has_debug) > 0 AND var_pop(general_vsize) > 0 THEN corr(general_has_debug, general_vsize) END AS r FROM z  UNION ALL SELECT 'general_has_debug' AS a, 'general_has_debug' AS b, CASE WHEN var_pop(general_has_debug) > 0 AND var_pop(general_has_debug) > 0 THEN corr(general_has_debug, general_has_debug) END AS r FROM z  UNION ALL SELECT 'general_has_debug' AS a, 'general_exports' AS b, CASE WHEN var_pop(general_has_debug) > 0 AND var_pop(general_exports) > 0 THEN corr(general_has_debug, general_exports) END AS r FROM z  UNION ALL SELECT 'general_has_debug' AS a, 'general_imports' AS b, CASE WHEN var_pop(general_has_debug) > 0 AND var_pop(general_imports) > 0 THEN corr(general_has_debug, general_imports) END AS r FROM z  UNION ALL SELECT 'general_has_debug' AS a, 'general_has_relocations' AS b, CASE WHEN var_pop(general_has_debug) > 0 AND var_pop(general_has_relocations) > 0 THEN corr(general_has_debug, general_has_relocations) END AS r FROM z  UNION ALL SELECT 'general_has_debug' AS a, 'general_has_resources' AS b, CASE WHEN var_pop(general_has_debug) > 0 AND var_pop(general_has_resources) > 0 THEN corr(general_has_debug, general_has_resources) END AS r FROM z  UNION ALL SELECT 'general_has_debug' AS a, 'general_has_signature' AS b, CASE WHEN var_pop(general_has_debug) > 0 AND var_pop(general_has_signature) > 0 THEN corr(general_has_debug, general_has_signature) END AS r FROM z  UNION ALL SELECT 'general_has_debug' AS a, 'general_has_tls' AS b, CASE WHEN var_pop(general_has_debug) > 0 AND var_pop(general_has_tls) > 0 THEN corr(general_has_debug, general_has_tls) END AS r FROM z  UNION ALL SELECT 'general_has_debug' AS a, 'general_symbols' AS b, CASE WHEN var_pop(general_has_debug) > 0 AND var_pop(general_symbols) > 0 THEN corr(general_has_debug, general_symbols) END AS r FROM z  UNION ALL SELECT 'general_has_debug' AS a, 'header_coff_timestamp' AS b, CASE WHEN var_pop(general_has_debug) > 0 AND var_pop(header_coff_timestamp) > 0 THEN corr(general_has_debug, header_coff_timestamp) END AS r FROM z  UNION ALL SELECT 'general_has_debug' AS a, 'header_optional_major_image_version' AS b, CASE WHEN var_pop(general_has_debug) > 0 AND var_pop(header_optional_major_image_version) > 0 THEN corr(general_has_debug, header_optional_major_image_version) END AS r FROM z  UNION ALL SELECT 'general_has_debug' AS a, 'header_optional_minor_image_version' AS b, CASE WHEN var_pop(general_has_debug) > 0 AND var_pop(header_optional_minor_image_version) > 0 THEN corr(general_has_debug, header_optional_minor_image_version) END AS r FROM z  UNION ALL SELECT 'general_has_debug' AS a, 'header_optional_major_linker_version' AS b, CASE WHEN var_pop(general_has_debug) > 0 AND var_pop(header_optional_major_linker_version) > 0 THEN corr(general_has_debug, header_optional_major_linker_version) END AS r FROM z  UNION ALL SELECT 'general_has_debug' AS a, 'header_optional_minor_linker_version' AS b, CASE WHEN var_pop(general_has_debug) > 0 AND var_pop(header_optional_minor_linker_version) > 0 THEN corr(general_has_debug, header_optional_minor_linker_version) END AS r FROM z  UNION ALL SELECT 'general_has_debug' AS a, 'header_optional_major_operating_system_version' AS b, CASE WHEN var_pop(general_has_debug) > 0 AND var_pop(header_optional_major_operating_system_version) > 0 THEN corr(general_has_debug, header_optional_major_operating_system_version) END AS r FROM z  UNION ALL SELECT 'general_has_debug' AS a, 'header_optional_minor_operating_system_version' AS b, CASE WHEN var_pop(general_has_debug) > 0 AND var_pop(header_optional_minor_operating_system_version) > 0 THEN corr(general_has_debug, header_optional_minor_operating_system_version) END AS r FROM z  UNION ALL SELECT 'general_has_debug' AS a, 'header_optional_major_subsystem_version' AS b, CASE WHEN var_pop(general_has_debug) > 0 AND var_pop(header_optional_major_subsystem_version) > 0 THEN corr(general_has_debug, header_optional_major_subsystem_version) END AS r FROM z  UNION ALL SELECT 'general_has_debug' AS a, 'header_optional_minor_subsystem_version' AS b, CASE WHEN var_pop(general_has_debug) > 0 AND var_pop(header_optional_minor_subsystem_version) > 0 THEN corr(general_has_debug, header_optional_minor_subsystem_version) END AS r FROM z  UNION ALL SELECT 'general_has_debug' AS a, 'header_optional_sizeof_code' AS b, CASE WHEN var_pop(general_has_debug) > 0 AND var_pop(header_optional_sizeof_code) > 0 THEN corr(general_has_debug, header_optional_sizeof_code) END AS r FROM z  UNION ALL SELECT 'general_has_debug' AS a, 'header_optional_sizeof_headers' AS b, CASE WHEN var_pop(general_has_debug) > 0 AND var_pop(header_optional_sizeof_headers) > 0 THEN corr(general_has_debug, header_optional_sizeof_headers) END AS r FROM z  UNION ALL SELECT 'general_has_debug' AS a, 'header_optional_sizeof_heap_commit' AS b, CASE WHEN var_pop(general_has_debug) > 0 AND var_pop(header_optional_sizeof_heap_commit) > 0 THEN corr(general_has_debug, header_optional_sizeof_heap_commit) END AS r FROM z  UNION ALL SELECT 'general_exports' AS a, 'general_size' AS b, CASE WHEN var_pop(general_exports) > 0 AND var_pop(general_size) > 0 THEN corr(general_exports, general_size) END AS r FROM z  UNION ALL SELECT 'general_exports' AS a, 'general_vsize' AS b, CASE WHEN var_pop(general_exports) > 0 AND var_pop(general_vsize) > 0 THEN corr(general_exports, general_vsize) END AS r FROM z  UNION ALL SELECT 'general_exports' AS a, 'general_has_debug' AS b, CASE WHEN var_pop(general_exports) > 0 AND var_pop(general_has_debug) > 0 THEN corr(general_exports, general_has_debug) END AS r FROM z  UNION ALL SELECT 'general_exports' AS a, 'general_exports' AS b, CASE WHEN var_pop(general_exports) > 0 AND var_pop(general_exports) > 0 THEN corr(general_exports, general_exports) END AS r FROM z  UNION ALL SELECT 'general_exports' AS a, 'general_imports' AS b, CASE WHEN var_pop(general_exports) > 0 AND var_pop(general_imports) > 0 THEN corr(general_exports, general_imports) END AS r FROM z  UNION ALL SELECT 'general_exports' AS a, 'general_has_relocations' AS b, CASE WHEN var_pop(general_exports) > 0 AND var_pop(general_has_relocations) > 0 THEN corr(general_exports, general_has_relocations) END AS r FROM z  UNION ALL SELECT 'general_exports' AS a, 'general_has_resources' AS b, CASE WHEN var_pop(general_exports) > 0 AND var_pop(general_has_resources) > 0 THEN corr(general_exports, general_has_resources) END AS r FROM z  UNION ALL SELECT 'general_exports' AS a, 'general_has_signature' AS b, CASE WHEN var_pop(general_exports) > 0 AND var_pop(general_has_signature) > 0 THEN corr(general_exports, general_has_signature) END AS r FROM z  UNION ALL SELECT 'general_exports' AS a, 'general_has_tls' AS b, CASE WHEN var_pop(general_exports) > 0 AND var_pop(general_has_tls) > 0 THEN corr(general_exports, general_has_tls) END AS r FROM z  UNION ALL SELECT 'general_exports' AS a, 'general_symbols' AS b, CASE WHEN var_pop(general_exports) > 0 AND var_pop(general_symbols) > 0 THEN corr(general_exports, general_symbols) END AS r FROM z  UNION ALL SELECT 'general_exports' AS a, 'header_coff_timestamp' AS b, CASE WHEN var_pop(general_exports) > 0 AND var_pop(header_coff_timestamp) > 0 THEN corr(general_exports, header_coff_timestamp) END AS r FROM z  UNION ALL SELECT 'general_exports' AS a, 'header_optional_major_image_version' AS b, CASE WHEN var_pop(general_exports) > 0 AND var_pop(header_optional_major_image_version) > 0 THEN corr(general_exports, header_optional_major_image_version) END AS r FROM z  UNION ALL SELECT 'general_exports' AS a, 'header_optional_minor_image_version' AS b, CASE WHEN var_pop(general_exports) > 0 AND var_pop(header_optional_minor_image_version) > 0 THEN corr(general_exports, header_optional_minor_image_version) END AS r FROM z  UNION ALL SELECT 'general_exports' AS a, 'header_optional_major_linker_version' AS b, CASE WHEN var_pop(general_exports) > 0 AND var_pop(header_optional_major_linker_version) > 0 THEN corr(general_exports, header_optional_major_linker_version) END AS r FROM z  UNION ALL SELECT 'general_exports' AS a, 'header_optional_minor_linker_version' AS b, CASE WHEN var_pop(general_exports) > 0 AND var_pop(header_optional_minor_linker_version) > 0 THEN corr(general_exports, header_optional_minor_linker_version) END AS r FROM z  UNION ALL SELECT 'general_exports' AS a, 'header_optional_major_operating_system_version' AS b, CASE WHEN var_pop(general_exports) > 0 AND var_pop(header_optional_major_operating_system_version) > 0 THEN corr(general_exports, header_optional_major_operating_system_version) END AS r FROM z  UNION ALL SELECT 'general_exports' AS a, 'header_optional_minor_operating_system_version' AS b, CASE WHEN var_pop(general_exports) > 0 AND var_pop(header_optional_minor_operating_system_version) > 0 THEN corr(general_exports, header_optional_minor_operating_system_version) END AS r FROM z  UNION ALL SELECT 'general_exports' AS a, 'header_optional_major_subsystem_version' AS b, CASE WHEN var_pop(general_exports) > 0 AND var_pop(header_optional_major_subsystem_version) > 0 THEN corr(general_exports, header_optional_major_subsystem_version) END AS r FROM z  UNION ALL SELECT 'general_exports' AS a, 'header_optional_minor_subsystem_version' AS b, CASE WHEN var_pop(general_exports) > 0 AND var_pop(header_optional_minor_subsystem_version) > 0 THEN corr(general_exports, header_optional_minor_subsystem_version) END AS r FROM z  UNION ALL SELECT 'general_exports' AS a, 'header_optional_sizeof_code' AS b, CASE WHEN var_pop(general_exports) > 0 AND var_pop(header_optional_sizeof_code) > 0 THEN corr(general_exports, header_optional_sizeof_code) END AS r FROM z  UNION ALL SELECT 'general_exports' AS a, 'header_optional_sizeof_headers' AS b, CASE WHEN var_pop(general_exports) > 0 AND var_pop(header_optional_sizeof_headers) > 0 THEN corr(general_exports, header_optional_sizeof_headers) END AS r FROM z  UNION ALL SELECT 'general_exports' AS a, 'header_optional_sizeof_heap_commit' AS b, CASE WHEN var_pop(general_exports) > 0 AND var_pop(header_optional_sizeof_heap_commit) > 0 THEN corr(general_exports, header_optional_sizeof_heap_commit) END AS r FROM z  UNION ALL SELECT 'general_imports' AS a, 'general_size' AS b, CASE WHEN var_pop(general_imports) > 0 AND var_pop(general_size) > 0 THEN corr(general_imports, general_size) END AS r FROM z  UNION ALL SELECT 'general_imports' AS a, 'general_vsize' AS b, CASE WHEN var_pop(general_imports) > 0 AND var_pop(general_vsize) > 0 THEN corr(general_imports, general_vsize) END AS r FROM z  UNION ALL SELECT 'general_imports' AS a, 'general_has_debug' AS b, CASE WHEN var_pop(general_imports) > 0 AND var_pop(general_has_debug) > 0 THEN corr(general_imports, general_has_debug) END AS r FROM z  UNION ALL SELECT 'general_imports' AS a, 'general_exports' AS b, CASE WHEN var_pop(general_imports) > 0 AND var_pop(general_exports) > 0 THEN corr(general_imports, general_exports) END AS r FROM z  UNION ALL SELECT 'general_imports' AS a, 'general_imports' AS b, CASE WHEN var_pop(general_imports) > 0 AND var_pop(general_imports) > 0 THEN corr(general_imports, general_imports) END AS r FROM z  UNION ALL SELECT 'general_imports' AS a, 'general_has_relocations' AS b, CASE WHEN var_pop(general_imports) > 0 AND var_pop(general_has_relocations) > 0 THEN corr(general_imports, general_has_relocations) END AS r FROM z  UNION ALL SELECT 'general_imports' AS a, 'general_has_resources' AS b, CASE WHEN var_pop(general_imports) > 0 AND var_pop(general_has_resources) > 0 THEN corr(general_imports, general_has_resources) END AS r FROM z  UNION ALL SELECT 'general_imports' AS a, 'general_has_signature' AS b, CASE WHEN var_pop(general_imports) > 0 AND var_pop(general_has_signature) > 0 THEN corr(general_imports, general_has_signature) END AS r FROM z  UNION ALL SELECT 'general_imports' AS a, 'general_has_tls' AS b, CASE WHEN var_pop(general_imports) > 0 AND var_pop(general_has_tls) > 0 THEN corr(general_imports, general_has_tls) END AS r FROM z  UNION ALL SELECT 'general_imports' AS a, 'general_symbols' AS b, CASE WHEN var_pop(general_imports) > 0 AND var_pop(general_symbols) > 0 THEN corr(general_imports, general_symbols) END AS r FROM z  UNION ALL SELECT 'general_imports' AS a, 'header_coff_timestamp' AS b, CASE WHEN var_pop(general_imports) > 0 AND var_pop(header_coff_timestamp) > 0 THEN corr(general_imports, header_coff_timestamp) END AS r FROM z  UNION ALL SELECT 'general_imports' AS a, 'header_optional_major_image_version' AS b, CASE WHEN var_pop(general_imports) > 0 AND var_pop(header_optional_major_image_version) > 0 THEN corr(general_imports, header_optional_major_image_version) END AS r FROM z  UNION ALL SELECT 'general_imports' AS a, 'header_optional_minor_image_version' AS b, CASE WHEN var_pop(general_imports) > 0 AND var_pop(header_optional_minor_image_version) > 0 THEN corr(general_imports, header_optional_minor_image_version) END AS r FROM z  UNION ALL SELECT 'general_imports' AS a, 'header_optional_major_linker_version' AS b, CASE WHEN var_pop(general_imports) > 0 AND var_pop(header_optional_major_linker_version) > 0 THEN corr(general_imports, header_optional_major_linker_version) END AS r FROM z  UNION ALL SELECT 'general_imports' AS a, 'header_optional_minor_linker_version' AS b, CASE WHEN var_pop(general_imports) > 0 AND var_pop(header_optional_minor_linker_version) > 0 THEN corr(general_imports, header_optional_minor_linker_version) END AS r FROM z  UNION ALL SELECT 'general_imports' AS a, 'header_optional_major_operating_system_version' AS b, CASE WHEN var_pop(general_imports) > 0 AND var_pop(header_optional_major_operating_system_version) > 0 THEN corr(general_imports, header_optional_major_operating_system_version) END AS r FROM z  UNION ALL SELECT 'general_imports' AS a, 'header_optional_minor_operating_system_version' AS b, CASE WHEN var_pop(general_imports) > 0 AND var_pop(header_optional_minor_operating_system_version) > 0 THEN corr(general_imports, header_optional_minor_operating_system_version) END AS r FROM z  UNION ALL SELECT 'general_imports' AS a, 'header_optional_major_subsystem_version' AS b, CASE WHEN var_pop(general_imports) > 0 AND var_pop(header_optional_major_subsystem_version) > 0 THEN corr(general_imports, header_optional_major_subsystem_version) END AS r FROM z  UNION ALL SELECT 'general_imports' AS a, 'header_optional_minor_subsystem_version' AS b, CASE WHEN var_pop(general_imports) > 0 AND var_pop(header_optional_minor_subsystem_version) > 0 THEN corr(general_imports, header_optional_minor_subsystem_version) END AS r FROM z  UNION ALL SELECT 'general_imports' AS a, 'header_optional_sizeof_code' AS b, CASE WHEN var_pop(general_imports) > 0 AND var_pop(header_optional_sizeof_code) > 0 THEN corr(general_imports, header_optional_sizeof_code) END AS r FROM z  UNION ALL SELECT 'general_imports' AS a, 'header_optional_sizeof_headers' AS b, CASE WHEN var_pop(general_imports) > 0 AND var_pop(header_optional_sizeof_headers) > 0 THEN corr(general_imports, header_optional_sizeof_headers) END AS r FROM z  UNION ALL SELECT 'general_imports' AS a, 'header_optional_sizeof_heap_commit' AS b, CASE WHEN var_pop(general_imports) > 0 AND var_pop(header_optional_sizeof_heap_commit) > 0 THEN corr(general_imports, header_optional_sizeof_heap_commit) END AS r FROM z  UNION ALL SELECT 'general_has_relocations' AS a, 'general_size' AS b, CASE WHEN var_pop(general_has_relocations) > 0 AND var_pop(general_size) > 0 THEN corr(general_has_relocations, general_size) END AS r FROM z  UNION ALL SELECT 'general_has_relocations' AS a, 'general_vsize' AS b, CASE WHEN var_pop(general_has_relocations) > 0 AND var_pop(general_vsize) > 0 THEN corr(general_has_relocations, general_vsize) END AS r FROM z  UNION ALL SELECT 'general_has_relocations' AS a, 'general_has_debug' AS b, CASE WHEN var_pop(general_has_relocations) > 0 AND var_pop(general_has_debug) > 0 THEN corr(general_has_relocations, general_has_debug) END AS r FROM z  UNION ALL SELECT 'general_has_relocations' AS a, 'general_exports' AS b, CASE WHEN var_pop(general_has_relocations) > 0 AND var_pop(general_exports) > 0 THEN corr(general_has_relocations, general_exports) END AS r FROM z  UNION ALL SELECT 'general_has_relocations' AS a, 'general_imports' AS b, CASE WHEN var_pop(general_has_relocations) > 0 AND var_pop(general_imports) > 0 THEN corr(general_has_relocations, general_imports) END AS r FROM z  UNION ALL SELECT 'general_has_relocations' AS a, 'general_has_relocations' AS b, CASE WHEN var_pop(general_has_relocations) > 0 AND var_pop(general_has_relocations) > 0 THEN corr(general_has_relocations, general_has_relocations) END AS r FROM z  UNION ALL SELECT 'general_has_relocations' AS a, 'general_has_resources' AS b, CASE WHEN var_pop(general_has_relocations) > 0 AND var_pop(general_has_resources) > 0 THEN corr(general_has_relocations, general_has_resources) END AS r FROM z  UNION ALL SELECT 'general_has_relocations' AS a, 'general_has_signature' AS b, CASE WHEN var_pop(general_has_relocations) > 0 AND var_pop(general_has_signature) > 0 THEN corr(general_has_relocations, general_has_signature) END AS r FROM z  UNION ALL SELECT 'general_has_relocations' AS a, 'general_has_tls' AS b, CASE WHEN var_pop(general_has_relocations) > 0 AND var_pop(general_has_tls) > 0 THEN corr(general_has_relocations, general_has_tls) END AS r FROM z  UNION ALL SELECT 'general_has_relocations' AS a, 'general_symbols' AS b, CASE WHEN var_pop(general_has_relocations) > 0 AND var_pop(general_symbols) > 0 THEN corr(general_has_relocations, general_symbols) END AS r FROM z  UNION ALL SELECT 'general_has_relocations' AS a, 'header_coff_timestamp' AS b, CASE WHEN var_pop(general_has_relocations) > 0 AND var_pop(header_coff_timestamp) > 0 THEN corr(general_has_relocations, header_coff_timestamp) END AS r FROM z  UNION ALL SELECT 'general_has_relocations' AS a, 'header_optional_major_image_version' AS b, CASE WHEN var_pop(general_has_relocations) > 0 AND var_pop(header_optional_major_image_version) > 0 THEN corr(general_has_relocations, header_optional_major_image_version) END AS r FROM z  UNION ALL SELECT 'general_has_relocations' AS a, 'header_optional_minor_image_version' AS b, CASE WHEN var_pop(general_has_relocations) > 0 AND var_pop(header_optional_minor_image_version) > 0 THEN corr(general_has_relocations, header_optional_minor_image_version) END AS r FROM z  UNION ALL SELECT 'general_has_relocations' AS a, 'header_optional_major_linker_version' AS b, CASE WHEN var_pop(general_has_relocations) > 0 AND var_pop(header_optional_major_linker_version) > 0 THEN corr(general_has_relocations, header_optional_major_linker_version) END AS r FROM z  UNION ALL SELECT 'general_has_relocations' AS a, 'header_optional_minor_linker_version' AS b, CASE WHEN var_pop(general_has_relocations) > 0 AND var_pop(header_optional_minor_linker_version) > 0 THEN corr(general_has_relocations, header_optional_minor_linker_version) END AS r FROM z  UNION ALL SELECT 'general_has_relocations' AS a, 'header_optional_major_operating_system_version' AS b, CASE WHEN var_pop(general_has_relocations) > 0 AND var_pop(header_optional_major_operating_system_version) > 0 THEN corr(general_has_relocations, header_optional_major_operating_system_version) END AS r FROM z  UNION ALL SELECT 'general_has_relocations' AS a, 'header_optional_minor_operating_system_version' AS b, CASE WHEN var_pop(general_has_relocations) > 0 AND var_pop(header_optional_minor_operating_system_version) > 0 THEN corr(general_has_relocations, header_optional_minor_operating_system_version) END AS r FROM z  UNION ALL SELECT 'general_has_relocations' AS a, 'header_optional_major_subsystem_version' AS b, CASE WHEN var_pop(general_has_relocations) > 0 AND var_pop(header_optional_major_subsystem_version) > 0 THEN corr(general_has_relocations, header_optional_major_subsystem_version) END AS r FROM z  UNION ALL SELECT 'general_has_relocations' AS a, 'header_optional_minor_subsystem_version' AS b, CASE WHEN var_pop(general_has_relocations) > 0 AND var_pop(header_optional_minor_subsystem_version) > 0 THEN corr(general_has_relocations, header_optional_minor_subsystem_version) END AS r FROM z  UNION ALL SELECT 'general_has_relocations' AS a, 'header_optional_sizeof_code' AS b, CASE WHEN var_pop(general_has_relocations) > 0 AND var_pop(header_optional_sizeof_code) > 0 THEN corr(general_has_relocations, header_optional_sizeof_code) END AS r FROM z  UNION ALL SELECT 'general_has_relocations' AS a, 'header_optional_sizeof_headers' AS b, CASE WHEN var_pop(general_has_relocations) > 0 AND var_pop(header_optional_sizeof_headers) > 0 THEN corr(general_has_relocations, header_optional_sizeof_headers) END AS r FROM z  UNION ALL SELECT 'general_has_relocations' AS a, 'header_optional_sizeof_heap_commit' AS b, CASE WHEN var_pop(general_has_relocations) > 0 AND var_pop(header_optional_sizeof_heap_commit) > 0 THEN corr(general_has_relocations, header_optional_sizeof_heap_commit) END AS r FROM z  UNION ALL SELECT 'general_has_resources' AS a, 'general_size' AS b, CASE WHEN var_pop(general_has_resources) > 0 AND var_pop(general_size) > 0 THEN corr(general_has_resources, general_size) END AS r FROM z  UNION ALL SELECT 'general_has_resources' AS a, 'general_vsize' AS b, CASE WHEN var_pop(general_has_resources) > 0 AND var_pop(general_vsize) > 0 THEN corr(general_has_resources, general_vsize) END AS r FROM z  UNION ALL SELECT 'general_has_resources' AS a, 'general_has_debug' AS b, CASE WHEN var_pop(general_has_resources) > 0 AND var_pop(general_has_debug) > 0 THEN corr(general_has_resources, general_has_debug) END AS r FROM z  UNION ALL SELECT 'general_has_resources' AS a, 'general_exports' AS b, CASE WHEN var_pop(general_has_resources) > 0 AND var_pop(general_exports) > 0 THEN corr(general_has_resources, general_exports) END AS r FROM z  UNION ALL SELECT 'general_has_resources' AS a, 'general_imports' AS b, CASE WHEN var_pop(general_has_resources) > 0 AND var_pop(general_imports) > 0 THEN corr(general_has_resources, general_imports) END AS r FROM z  UNION ALL SELECT 'general_has_resources' AS a, 'general_has_relocations' AS b, CASE WHEN var_pop(general_has_resources) > 0 AND var_pop(general_has_relocations) > 0 THEN corr(general_has_resources, general_has_relocations) END AS r FROM z  UNION ALL SELECT 'general_has_resources' AS a, 'general_has_resources' AS b, CASE WHEN var_pop(general_has_resources) > 0 AND var_pop(general_has_resources) > 0 THEN corr(general_has_resources, general_has_resources) END AS r FROM z  UNION ALL SELECT 'general_has_resources' AS a, 'general_has_signature' AS b, CASE WHEN var_pop(general_has_resources) > 0 AND var_pop(general_has_signature) > 0 THEN corr(general_has_resources, general_has_signature) END AS r FROM z  UNION ALL SELECT 'general_has_resources' AS a, 'general_has_tls' AS b, CASE WHEN var_pop(general_has_resources) > 0 AND var_pop(general_has_tls) > 0 THEN corr(general_has_resources, general_has_tls) END AS r FROM z  UNION ALL SELECT 'general_has_resources' AS a, 'general_symbols' AS b, CASE WHEN var_pop(general_has_resources) > 0 AND var_pop(general_symbols) > 0 THEN corr(general_has_resources, general_symbols) END AS r FROM z  UNION ALL SELECT 'general_has_resources' AS a, 'header_coff_timestamp' AS b, CASE WHEN var_pop(general_has_resources) > 0 AND var_pop(header_coff_timestamp) > 0 THEN corr(general_has_resources, header_coff_timestamp) END AS r FROM z  UNION ALL SELECT 'general_has_resources' AS a, 'header_optional_major_image_version' AS b, CASE WHEN var_pop(general_has_resources) > 0 AND var_pop(header_optional_major_image_version) > 0 THEN corr(general_has_resources, header_optional_major_image_version) END AS r FROM z  UNION ALL SELECT 'general_has_resources' AS a, 'header_optional_minor_image_version' AS b, CASE WHEN var_pop(general_has_resources) > 0 AND var_pop(header_optional_minor_image_version) > 0 THEN corr(general_has_resources, header_optional_minor_image_version) END AS r FROM z  UNION ALL SELECT 'general_has_resources' AS a, 'header_optional_major_linker_version' AS b, CASE WHEN var_pop(general_has_resources) > 0 AND var_pop(header_optional_major_linker_version) > 0 THEN corr(general_has_resources, header_optional_major_linker_version) END AS r FROM z  UNION ALL SELECT 'general_has_resources' AS a, 'header_optional_minor_linker_version' AS b, CASE WHEN var_pop(general_has_resources) > 0 AND var_pop(header_optional_minor_linker_version) > 0 THEN corr(general_has_resources, header_optional_minor_linker_version) END AS r FROM z  UNION ALL SELECT 'general_has_resources' AS a, 'header_optional_major_operating_system_version' AS b, CASE WHEN var_pop(general_has_resources) > 0 AND var_pop(header_optional_major_operating_system_version) > 0 THEN corr(general_has_resources, header_optional_major_operating_system_version) END AS r FROM z  UNION ALL SELECT 'general_has_resources' AS a, 'header_optional_minor_operating_system_version' AS b, CASE WHEN var_pop(general_has_resources) > 0 AND var_pop(header_optional_minor_operating_system_version) > 0 THEN corr(general_has_resources, header_optional_minor_operating_system_version) END AS r FROM z  UNION ALL SELECT 'general_has_resources' AS a, 'header_optional_major_subsystem_version' AS b, CASE WHEN var_pop(general_has_resources) > 0 AND var_pop(header_optional_major_subsystem_version) > 0 THEN corr(general_has_resources, header_optional_major_subsystem_version) END AS r FROM z  UNION ALL SELECT 'general_has_resources' AS a, 'header_optional_minor_subsystem_version' AS b, CASE WHEN var_pop(general_has_resources) > 0 AND var_pop(header_optional_minor_subsystem_version) > 0 THEN corr(general_has_resources, header_optional_minor_subsystem_version) END AS r FROM z  UNION ALL SELECT 'general_has_resources' AS a, 'header_optional_sizeof_code' AS b, CASE WHEN var_pop(general_has_resources) > 0 AND var_pop(header_optional_sizeof_code) > 0 THEN corr(general_has_resources, header_optional_sizeof_code) END AS r FROM z  UNION ALL SELECT 'general_has_resources' AS a, 'header_optional_sizeof_headers' AS b, CASE WHEN var_pop(general_has_resources) > 0 AND var_pop(header_optional_sizeof_headers) > 0 THEN corr(general_has_resources, header_optional_sizeof_headers) END AS r FROM z  UNION ALL SELECT 'general_has_resources' AS a, 'header_optional_sizeof_heap_commit' AS b, CASE WHEN var_pop(general_has_resources) > 0 AND var_pop(header_optional_sizeof_heap_commit) > 0 THEN corr(general_has_resources, header_optional_sizeof_heap_commit) END AS r FROM z  UNION ALL SELECT 'general_has_signature' AS a, 'general_size' AS b, CASE WHEN var_pop(general_has_signature) > 0 AND var_pop(general_size) > 0 THEN corr(general_has_signature, general_size) END AS r FROM z  UNION ALL SELECT 'general_has_signature' AS a, 'general_vsize' AS b, CASE WHEN var_pop(general_has_signature) > 0 AND var_pop(general_vsize) > 0 THEN corr(general_has_signature, general_vsize) END AS r FROM z  UNION ALL SELECT 'general_has_signature' AS a, 'general_has_debug' AS b, CASE WHEN var_pop(general_has_signature) > 0 AND var_pop(general_has_debug) > 0 THEN corr(general_has_signature, general_has_debug) END AS r FROM z  UNION ALL SELECT 'general_has_signature' AS a, 'general_exports' AS b, CASE WHEN var_pop(general_has_signature) > 0 AND var_pop(general_exports) > 0 THEN corr(general_has_signature, general_exports) END AS r FROM z  UNION ALL SELECT 'general_has_signature' AS a, 'general_imports' AS b, CASE WHEN var_pop(general_has_signature) > 0 AND var_pop(general_imports) > 0 THEN corr(general_has_signature, general_imports) END AS r FROM z  UNION ALL SELECT 'general_has_signature' AS a, 'general_has_relocations' AS b, CASE WHEN var_pop(general_has_signature) > 0 AND var_pop(general_has_relocations) > 0 THEN corr(general_has_signature, general_has_relocations) END AS r FROM z  UNION ALL SELECT 'general_has_signature' AS a, 'general_has_resources' AS b, CASE WHEN var_pop(general_has_signature) > 0 AND var_pop(general_has_resources) > 0 THEN corr(general_has_signature, general_has_resources) END AS r FROM z  UNION ALL SELECT 'general_has_signature' AS a, 'general_has_signature' AS b, CASE WHEN var_pop(general_has_signature) > 0 AND var_pop(general_has_signature) > 0 THEN corr(general_has_signature, general_has_signature) END AS r FROM z  UNION ALL SELECT 'general_has_signature' AS a, 'general_has_tls' AS b, CASE WHEN var_pop(general_has_signature) > 0 AND var_pop(general_has_tls) > 0 THEN corr(general_has_signature, general_has_tls) END AS r FROM z  UNION ALL SELECT 'general_has_signature' AS a, 'general_symbols' AS b, CASE WHEN var_pop(general_has_signature) > 0 AND var_pop(general_symbols) > 0 THEN corr(general_has_signature, general_symbols) END AS r FROM z  UNION ALL SELECT 'general_has_signature' AS a, 'header_coff_timestamp' AS b, CASE WHEN var_pop(general_has_signature) > 0 AND var_pop(header_coff_timestamp) > 0 THEN corr(general_has_signature, header_coff_timestamp) END AS r FROM z  UNION ALL SELECT 'general_has_signature' AS a, 'header_optional_major_image_version' AS b, CASE WHEN var_pop(general_has_signature) > 0 AND var_pop(header_optional_major_image_version) > 0 THEN corr(general_has_signature, header_optional_major_image_version) END AS r FROM z  UNION ALL SELECT 'general_has_signature' AS a, 'header_optional_minor_image_version' AS b, CASE WHEN var_pop(general_has_signature) > 0 AND var_pop(header_optional_minor_image_version) > 0 THEN corr(general_has_signature, header_optional_minor_image_version) END AS r FROM z  UNION ALL SELECT 'general_has_signature' AS a, 'header_optional_major_linker_version' AS b, CASE WHEN var_pop(general_has_signature) > 0 AND var_pop(header_optional_major_linker_version) > 0 THEN corr(general_has_signature, header_optional_major_linker_version) END AS r FROM z  UNION ALL SELECT 'general_has_signature' AS a, 'header_optional_minor_linker_version' AS b, CASE WHEN var_pop(general_has_signature) > 0 AND var_pop(header_optional_minor_linker_version) > 0 THEN corr(general_has_signature, header_optional_minor_linker_version) END AS r FROM z  UNION ALL SELECT 'general_has_signature' AS a, 'header_optional_major_operating_system_version' AS b, CASE WHEN var_pop(general_has_signature) > 0 AND var_pop(header_optional_major_operating_system_version) > 0 THEN corr(general_has_signature, header_optional_major_operating_system_version) END AS r FROM z  UNION ALL SELECT 'general_has_signature' AS a, 'header_optional_minor_operating_system_version' AS b, CASE WHEN var_pop(general_has_signature) > 0 AND var_pop(header_optional_minor_operating_system_version) > 0 THEN corr(general_has_signature, header_optional_minor_operating_system_version) END AS r FROM z  UNION ALL SELECT 'general_has_signature' AS a, 'header_optional_major_subsystem_version' AS b, CASE WHEN var_pop(general_has_signature) > 0 AND var_pop(header_optional_major_subsystem_version) > 0 THEN corr(general_has_signature, header_optional_major_subsystem_version) END AS r FROM z  UNION ALL SELECT 'general_has_signature' AS a, 'header_optional_minor_subsystem_version' AS b, CASE WHEN var_pop(general_has_signature) > 0 AND var_pop(header_optional_minor_subsystem_version) > 0 THEN corr(general_has_signature, header_optional_minor_subsystem_version) END AS r FROM z  UNION ALL SELECT 'general_has_signature' AS a, 'header_optional_sizeof_code' AS b, CASE WHEN var_pop(general_has_signature) > 0 AND var_pop(header_optional_sizeof_code) > 0 THEN corr(general_has_signature, header_optional_sizeof_code) END AS r FROM z  UNION ALL SELECT 'general_has_signature' AS a, 'header_optional_sizeof_headers' AS b, CASE WHEN var_pop(general_has_signature) > 0 AND var_pop(header_optional_sizeof_headers) > 0 THEN corr(general_has_signature, header_optional_sizeof_headers) END AS r FROM z  UNION ALL SELECT 'general_has_signature' AS a, 'header_optional_sizeof_heap_commit' AS b, CASE WHEN var_pop(general_has_signature) > 0 AND var_pop(header_optional_sizeof_heap_commit) > 0 THEN corr(general_has_signature, header_optional_sizeof_heap_commit) END AS r FROM z  UNION ALL SELECT 'general_has_tls' AS a, 'general_size' AS b, CASE WHEN var_pop(general_has_tls) > 0 AND var_pop(general_size) > 0 THEN corr(general_has_tls, general_size) END AS r FROM z  UNION ALL SELECT 'general_has_tls' AS a, 'general_vsize' AS b, CASE WHEN var_pop(general_has_tls) > 0 AND var_pop(general_vsize) > 0 THEN corr(general_has_tls, general_vsize) END AS r FROM z  UNION ALL SELECT 'general_has_tls' AS a, 'general_has_debug' AS b, CASE WHEN var_pop(general_has_tls) > 0 AND var_pop(general_has_debug) > 0 THEN corr(general_has_tls, general_has_debug) END AS r FROM z  UNION ALL SELECT 'general_has_tls' AS a, 'general_exports' AS b, CASE WHEN var_pop(general_has_tls) > 0 AND var_pop(general_exports) > 0 THEN corr(general_has_tls, general_exports) END AS r FROM z  UNION ALL SELECT 'general_has_tls' AS a, 'general_imports' AS b, CASE WHEN var_pop(general_has_tls) > 0 AND var_pop(general_imports) > 0 THEN corr(general_has_tls, general_imports) END AS r FROM z  UNION ALL SELECT 'general_has_tls' AS a, 'general_has_relocations' AS b, CASE WHEN var_pop(general_has_tls) > 0 AND var_pop(general_has_relocations) > 0 THEN corr(general_has_tls, general_has_relocations) END AS r FROM z  UNION ALL SELECT 'general_has_tls' AS a, 'general_has_resources' AS b, CASE WHEN var_pop(general_has_tls) > 0 AND var_pop(general_has_resources) > 0 THEN corr(general_has_tls, general_has_resources) END AS r FROM z  UNION ALL SELECT 'general_has_tls' AS a, 'general_has_signature' AS b, CASE WHEN var_pop(general_has_tls) > 0 AND var_pop(general_has_signature) > 0 THEN corr(general_has_tls, general_has_signature) END AS r FROM z  UNION ALL SELECT 'general_has_tls' AS a, 'general_has_tls' AS b, CASE WHEN var_pop(general_has_tls) > 0 AND var_pop(general_has_tls) > 0 THEN corr(general_has_tls, general_has_tls) END AS r FROM z  UNION ALL SELECT 'general_has_tls' AS a, 'general_symbols' AS b, CASE WHEN var_pop(general_has_tls) > 0 AND var_pop(general_symbols) > 0 THEN corr(general_has_tls, general_symbols) END AS r FROM z  UNION ALL SELECT 'general_has_tls' AS a, 'header_coff_timestamp' AS b, CASE WHEN var_pop(general_has_tls) > 0 AND var_pop(header_coff_timestamp) > 0 THEN corr(general_has_tls, header_coff_timestamp) END AS r FROM z  UNION ALL SELECT 'general_has_tls' AS a, 'header_optional_major_image_version' AS b, CASE WHEN var_pop(general_has_tls) > 0 AND var_pop(header_optional_major_image_version) > 0 THEN corr(general_has_tls, header_optional_major_image_version) END AS r FROM z  UNION ALL SELECT 'general_has_tls' AS a, 'header_optional_minor_image_version' AS b, CASE WHEN var_pop(general_has_tls) > 0 AND var_pop(header_optional_minor_image_version) > 0 THEN corr(general_has_tls, header_optional_minor_image_version) END AS r FROM z  UNION ALL SELECT 'general_has_tls' AS a, 'header_optional_major_linker_version' AS b, CASE WHEN var_pop(general_has_tls) > 0 AND var_pop(header_optional_major_linker_version) > 0 THEN corr(general_has_tls, header_optional_major_linker_version) END AS r FROM z  UNION ALL SELECT 'general_has_tls' AS a, 'header_optional_minor_linker_version' AS b, CASE WHEN var_pop(general_has_tls) > 0 AND var_pop(header_optional_minor_linker_version) > 0 THEN corr(general_has_tls, header_optional_minor_linker_version) END AS r FROM z  UNION ALL SELECT 'general_has_tls' AS a, 'header_optional_major_operating_system_version' AS b, CASE WHEN var_pop(general_has_tls) > 0 AND var_pop(header_optional_major_operating_system_version) > 0 THEN corr(general_has_tls, header_optional_major_operating_system_version) END AS r FROM z  UNION ALL SELECT 'general_has_tls' AS a, 'header_optional_minor_operating_system_version' AS b, CASE WHEN var_pop(general_has_tls) > 0 AND var_pop(header_optional_minor_operating_system_version) > 0 THEN corr(general_has_tls, header_optional_minor_operating_system_version) END AS r FROM z  UNION ALL SELECT 'general_has_tls' AS a, 'header_optional_major_subsystem_version' AS b, CASE WHEN var_pop(general_has_tls) > 0 AND var_pop(header_optional_major_subsystem_version) > 0 THEN corr(general_has_tls, header_optional_major_subsystem_version) END AS r FROM z  UNION ALL SELECT 'general_has_tls' AS a, 'header_optional_minor_subsystem_version' AS b, CASE WHEN var_pop(general_has_tls) > 0 AND var_pop(header_optional_minor_subsystem_version) > 0 THEN corr(general_has_tls, header_optional_minor_subsystem_version) END AS r FROM z  UNION ALL SELECT 'general_has_tls' AS a, 'header_optional_sizeof_code' AS b, CASE WHEN var_pop(general_has_tls) > 0 AND var_pop(header_optional_sizeof_code) > 0 THEN corr(general_has_tls, header_optional_sizeof_code) END AS r FROM z  UNION ALL SELECT 'general_has_tls' AS a, 'header_optional_sizeof_headers' AS b, CASE WHEN var_pop(general_has_tls) > 0 AND var_pop(header_optional_sizeof_headers) > 0 THEN corr(general_has_tls, header_optional_sizeof_headers) END AS r FROM z  UNION ALL SELECT 'general_has_tls' AS a, 'header_optional_sizeof_heap_commit' AS b, CASE WHEN var_pop(general_has_tls) > 0 AND var_pop(header_optional_sizeof_heap_commit) > 0 THEN corr(general_has_tls, header_optional_sizeof_heap_commit) END AS r FROM z  UNION ALL SELECT 'general_symbols' AS a, 'general_size' AS b, CASE WHEN var_pop(general_symbols) > 0 AND var_pop(general_size) > 0 THEN corr(general_symbols, general_size) END AS r FROM z  UNION ALL SELECT 'general_symbols' AS a, 'general_vsize' AS b, CASE WHEN var_pop(general_symbols) > 0 AND var_pop(general_vsize) > 0 THEN corr(general_symbols, general_vsize) END AS r FROM z  UNION ALL SELECT 'general_symbols' AS a, 'general_has_debug' AS b, CASE WHEN var_pop(general_symbols) > 0 AND var_pop(general_has_debug) > 0 THEN corr(general_symbols, general_has_debug) END AS r FROM z  UNION ALL SELECT 'general_symbols' AS a, 'general_exports' AS b, CASE WHEN var_pop(general_symbols) > 0 AND var_pop(general_exports) > 0 THEN corr(general_symbols, general_exports) END AS r FROM z  UNION ALL SELECT 'general_symbols' AS a, 'general_imports' AS b, CASE WHEN var_pop(general_symbols) > 0 AND var_pop(general_imports) > 0 THEN corr(general_symbols, general_imports) END AS r FROM z  UNION ALL SELECT 'general_symbols' AS a, 'general_has_relocations' AS b, CASE WHEN var_pop(general_symbols) > 0 AND var_pop(general_has_relocations) > 0 THEN corr(general_symbols, general_has_relocations) END AS r FROM z  UNION ALL SELECT 'general_symbols' AS a, 'general_has_resources' AS b, CASE WHEN var_pop(general_symbols) > 0 AND var_pop(general_has_resources) > 0 THEN corr(general_symbols, general_has_resources) END AS r FROM z  UNION ALL SELECT 'general_symbols' AS a, 'general_has_signature' AS b, CASE WHEN var_pop(general_symbols) > 0 AND var_pop(general_has_signature) > 0 THEN corr(general_symbols, general_has_signature) END AS r FROM z  UNION ALL SELECT 'general_symbols' AS a, 'general_has_tls' AS b, CASE WHEN var_pop(general_symbols) > 0 AND var_pop(general_has_tls) > 0 THEN corr(general_symbols, general_has_tls) END AS r FROM z  UNION ALL SELECT 'general_symbols' AS a, 'general_symbols' AS b, CASE WHEN var_pop(general_symbols) > 0 AND var_pop(general_symbols) > 0 THEN corr(general_symbols, general_symbols) END AS r FROM z  UNION ALL SELECT 'general_symbols' AS a, 'header_coff_timestamp' AS b, CASE WHEN var_pop(general_symbols) > 0 AND var_pop(header_coff_timestamp) > 0 THEN corr(general_symbols, header_coff_timestamp) END AS r FROM z  UNION ALL SELECT 'general_symbols' AS a, 'header_optional_major_image_version' AS b, CASE WHEN var_pop(general_symbols) > 0 AND var_pop(header_optional_major_image_version) > 0 THEN corr(general_symbols, header_optional_major_image_version) END AS r FROM z  UNION ALL SELECT 'general_symbols' AS a, 'header_optional_minor_image_version' AS b, CASE WHEN var_pop(general_symbols) > 0 AND var_pop(header_optional_minor_image_version) > 0 THEN corr(general_symbols, header_optional_minor_image_version) END AS r FROM z  UNION ALL SELECT 'general_symbols' AS a, 'header_optional_major_linker_version' AS b, CASE WHEN var_pop(general_symbols) > 0 AND var_pop(header_optional_major_linker_version) > 0 THEN corr(general_symbols, header_optional_major_linker_version) END AS r FROM z  UNION ALL SELECT 'general_symbols' AS a, 'header_optional_minor_linker_version' AS b, CASE WHEN var_pop(general_symbols) > 0 AND var_pop(header_optional_minor_linker_version) > 0 THEN corr(general_symbols, header_optional_minor_linker_version) END AS r FROM z  UNION ALL SELECT 'general_symbols' AS a, 'header_optional_major_operating_system_version' AS b, CASE WHEN var_pop(general_symbols) > 0 AND var_pop(header_optional_major_operating_system_version) > 0 THEN corr(general_symbols, header_optional_major_operating_system_version) END AS r FROM z  UNION ALL SELECT 'general_symbols' AS a, 'header_optional_minor_operating_system_version' AS b, CASE WHEN var_pop(general_symbols) > 0 AND var_pop(header_optional_minor_operating_system_version) > 0 THEN corr(general_symbols, header_optional_minor_operating_system_version) END AS r FROM z  UNION ALL SELECT 'general_symbols' AS a, 'header_optional_major_subsystem_version' AS b, CASE WHEN var_pop(general_symbols) > 0 AND var_pop(header_optional_major_subsystem_version) > 0 THEN corr(general_symbols, header_optional_major_subsystem_version) END AS r FROM z  UNION ALL SELECT 'general_symbols' AS a, 'header_optional_minor_subsystem_version' AS b, CASE WHEN var_pop(general_symbols) > 0 AND var_pop(header_optional_minor_subsystem_version) > 0 THEN corr(general_symbols, header_optional_minor_subsystem_version) END AS r FROM z  UNION ALL SELECT 'general_symbols' AS a, 'header_optional_sizeof_code' AS b, CASE WHEN var_pop(general_symbols) > 0 AND var_pop(header_optional_sizeof_code) > 0 THEN corr(general_symbols, header_optional_sizeof_code) END AS r FROM z  UNION ALL SELECT 'general_symbols' AS a, 'header_optional_sizeof_headers' AS b, CASE WHEN var_pop(general_symbols) > 0 AND var_pop(header_optional_sizeof_headers) > 0 THEN corr(general_symbols, header_optional_sizeof_headers) END AS r FROM z  UNION ALL SELECT 'general_symbols' AS a, 'header_optional_sizeof_heap_commit' AS b, CASE WHEN var_pop(general_symbols) > 0 AND var_pop(header_optional_sizeof_heap_commit) > 0 THEN corr(general_symbols, header_optional_sizeof_heap_commit) END AS r FROM z  UNION ALL SELECT 'header_coff_timestamp' AS a, 'general_size' AS b, CASE WHEN var_pop(header_coff_timestamp) > 0 AND var_pop(general_size) > 0 THEN corr(header_coff_timestamp, general_size) END AS r FROM z  UNION ALL SELECT 'header_coff_timestamp' AS a, 'general_vsize' AS b, CASE WHEN var_pop(header_coff_timestamp) > 0 AND var_pop(general_vsize) > 0 THEN corr(header_coff_timestamp, general_vsize) END AS r FROM z  UNION ALL SELECT 'header_coff_timestamp' AS a, 'general_has_debug' AS b, CASE WHEN var_pop(header_coff_timestamp) > 0 AND var_pop(general_has_debug) > 0 THEN corr(header_coff_timestamp, general_has_debug) END AS r FROM z  UNION ALL SELECT 'header_coff_timestamp' AS a, 'general_exports' AS b, CASE WHEN var_pop(header_coff_timestamp) > 0 AND var_pop(general_exports) > 0 THEN corr(header_coff_timestamp, general_exports) END AS r FROM z  UNION ALL SELECT 'header_coff_timestamp' AS a, 'general_imports' AS b, CASE WHEN var_pop(header_coff_timestamp) > 0 AND var_pop(general_imports) > 0 THEN corr(header_coff_timestamp, general_imports) END AS r FROM z  UNION ALL SELECT 'header_coff_timestamp' AS a, 'general_has_relocations' AS b, CASE WHEN var_pop(header_coff_timestamp) > 0 AND var_pop(general_has_relocations) > 0 THEN corr(header_coff_timestamp, general_has_relocations) END AS r FROM z  UNION ALL SELECT 'header_coff_timestamp' AS a, 'general_has_resources' AS b, CASE WHEN var_pop(header_coff_timestamp) > 0 AND var_pop(general_has_resources) > 0 THEN corr(header_coff_timestamp, general_has_resources) END AS r FROM z  UNION ALL SELECT 'header_coff_timestamp' AS a, 'general_has_signature' AS b, CASE WHEN var_pop(header_coff_timestamp) > 0 AND var_pop(general_has_signature) > 0 THEN corr(header_coff_timestamp, general_has_signature) END AS r FROM z  UNION ALL SELECT 'header_coff_timestamp' AS a, 'general_has_tls' AS b, CASE WHEN var_pop(header_coff_timestamp) > 0 AND var_pop(general_has_tls) > 0 THEN corr(header_coff_timestamp, general_has_tls) END AS r FROM z  UNION ALL SELECT 'header_coff_timestamp' AS a, 'general_symbols' AS b, CASE WHEN var_pop(header_coff_timestamp) > 0 AND var_pop(general_symbols) > 0 THEN corr(header_coff_timestamp, general_symbols) END AS r FROM z  UNION ALL SELECT 'header_coff_timestamp' AS a, 'header_coff_timestamp' AS b, CASE WHEN var_pop(header_coff_timestamp) > 0 AND var_pop(header_coff_timestamp) > 0 THEN corr(header_coff_timestamp, header_coff_timestamp) END AS r FROM z  UNION ALL SELECT 'header_coff_timestamp' AS a, 'header_optional_major_image_version' AS b, CASE WHEN var_pop(header_coff_timestamp) > 0 AND var_pop(header_optional_major_image_version) > 0 THEN corr(header_coff_timestamp, header_optional_major_image_version) END AS r FROM z  UNION ALL SELECT 'header_coff_timestamp' AS a, 'header_optional_minor_image_version' AS b, CASE WHEN var_pop(header_coff_timestamp) > 0 AND var_pop(header_optional_minor_image_version) > 0 THEN corr(header_coff_timestamp, header_optional_minor_image_version) END AS r FROM z  UNION ALL SELECT 'header_coff_timestamp' AS a, 'header_optional_major_linker_version' AS b, CASE WHEN var_pop(header_coff_timestamp) > 0 AND var_pop(header_optional_major_linker_version) > 0 THEN corr(header_coff_timestamp, header_optional_major_linker_version) END AS r FROM z  UNION ALL SELECT 'header_coff_timestamp' AS a, 'header_optional_minor_linker_version' AS b, CASE WHEN var_pop(header_coff_timestamp) > 0 AND var_pop(header_optional_minor_linker_version) > 0 THEN corr(header_coff_timestamp, header_optional_minor_linker_version) END AS r FROM z  UNION ALL SELECT 'header_coff_timestamp' AS a, 'header_optional_major_operating_system_version' AS b, CASE WHEN var_pop(header_coff_timestamp) > 0 AND var_pop(header_optional_major_operating_system_version) > 0 THEN corr(header_coff_timestamp, header_optional_major_operating_system_version) END AS r FROM z  UNION ALL SELECT 'header_coff_timestamp' AS a, 'header_optional_minor_operating_system_version' AS b, CASE WHEN var_pop(header_coff_timestamp) > 0 AND var_pop(header_optional_minor_operating_system_version) > 0 THEN corr(header_coff_timestamp, header_optional_minor_operating_system_version) END AS r FROM z  UNION ALL SELECT 'header_coff_timestamp' AS a, 'header_optional_major_subsystem_version' AS b, CASE WHEN var_pop(header_coff_timestamp) > 0 AND var_pop(header_optional_major_subsystem_version) > 0 THEN corr(header_coff_timestamp, header_optional_major_subsystem_version) END AS r FROM z  UNION ALL SELECT 'header_coff_timestamp' AS a, 'header_optional_minor_subsystem_version' AS b, CASE WHEN var_pop(header_coff_timestamp) > 0 AND var_pop(header_optional_minor_subsystem_version) > 0 THEN corr(header_coff_timestamp, header_optional_minor_subsystem_version) END AS r FROM z  UNION ALL SELECT 'header_coff_timestamp' AS a, 'header_optional_sizeof_code' AS b, CASE WHEN var_pop(header_coff_timestamp) > 0 AND var_pop(header_optional_sizeof_code) > 0 THEN corr(header_coff_timestamp, header_optional_sizeof_code) END AS r FROM z  UNION ALL SELECT 'header_coff_timestamp' AS a, 'header_optional_sizeof_headers' AS b, CASE WHEN var_pop(header_coff_timestamp) > 0 AND var_pop(header_optional_sizeof_headers) > 0 THEN corr(header_coff_timestamp, header_optional_sizeof_headers) END AS r FROM z  UNION ALL SELECT 'header_coff_timestamp' AS a, 'header_optional_sizeof_heap_commit' AS b, CASE WHEN var_pop(header_coff_timestamp) > 0 AND var_pop(header_optional_sizeof_heap_commit) > 0 THEN corr(header_coff_timestamp, header_optional_sizeof_heap_commit) END AS r FROM z  UNION ALL SELECT 'header_optional_major_image_version' AS a, 'general_size' AS b, CASE WHEN var_pop(header_optional_major_image_version) > 0 AND var_pop(general_size) > 0 THEN corr(header_optional_major_image_version, general_size) END AS r FROM z  UNION ALL SELECT 'header_optional_major_image_version' AS a, 'general_vsize' AS b, CASE WHEN var_pop(header_optional_major_image_version) > 0 AND var_pop(general_vsize) > 0 THEN corr(header_optional_major_image_version, general_vsize) END AS r FROM z  UNION ALL SELECT 'header_optional_major_image_version' AS a, 'general_has_debug' AS b, CASE WHEN var_pop(header_optional_major_image_version) > 0 AND var_pop(general_has_debug) > 0 THEN corr(header_optional_major_image_version, general_has_debug) END AS r FROM z  UNION ALL SELECT 'header_optional_major_image_version' AS a, 'general_exports' AS b, CASE WHEN var_pop(header_optional_major_image_version) > 0 AND var_pop(general_exports) > 0 THEN corr(header_optional_major_image_version, general_exports) END AS r FROM z  UNION ALL SELECT 'header_optional_major_image_version' AS a, 'general_imports' AS b, CASE WHEN var_pop(header_optional_major_image_version) > 0 AND var_pop(general_imports) > 0 THEN corr(header_optional_major_image_version, general_imports) END AS r FROM z  UNION ALL SELECT 'header_optional_major_image_version' AS a, 'general_has_relocations' AS b, CASE WHEN var_pop(header_optional_major_image_version) > 0 AND var_pop(general_has_relocations) > 0 THEN corr(header_optional_major_image_version, general_has_relocations) END AS r FROM z  UNION ALL SELECT 'header_optional_major_image_version' AS a, 'general_has_resources' AS b, CASE WHEN var_pop(header_optional_major_image_version) > 0 AND var_pop(general_has_resources) > 0 THEN corr(header_optional_major_image_version, general_has_resources) END AS r FROM z  UNION ALL SELECT 'header_optional_major_image_version' AS a, 'general_has_signature' AS b, CASE WHEN var_pop(header_optional_major_image_version) > 0 AND var_pop(general_has_signature) > 0 THEN corr(header_optional_major_image_version, general_has_signature) END AS r FROM z  UNION ALL SELECT 'header_optional_major_image_version' AS a, 'general_has_tls' AS b, CASE WHEN var_pop(header_optional_major_image_version) > 0 AND var_pop(general_has_tls) > 0 THEN corr(header_optional_major_image_version, general_has_tls) END AS r FROM z  UNION ALL SELECT 'header_optional_major_image_version' AS a, 'general_symbols' AS b, CASE WHEN var_pop(header_optional_major_image_version) > 0 AND var_pop(general_symbols) > 0 THEN corr(header_optional_major_image_version, general_symbols) END AS r FROM z  UNION ALL SELECT 'header_optional_major_image_version' AS a, 'header_coff_timestamp' AS b, CASE WHEN var_pop(header_optional_major_image_version) > 0 AND var_pop(header_coff_timestamp) > 0 THEN corr(header_optional_major_image_version, header_coff_timestamp) END AS r FROM z  UNION ALL SELECT 'header_optional_major_image_version' AS a, 'header_optional_major_image_version' AS b, CASE WHEN var_pop(header_optional_major_image_version) > 0 AND var_pop(header_optional_major_image_version) > 0 THEN corr(header_optional_major_image_version, header_optional_major_image_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_image_version' AS a, 'header_optional_minor_image_version' AS b, CASE WHEN var_pop(header_optional_major_image_version) > 0 AND var_pop(header_optional_minor_image_version) > 0 THEN corr(header_optional_major_image_version, header_optional_minor_image_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_image_version' AS a, 'header_optional_major_linker_version' AS b, CASE WHEN var_pop(header_optional_major_image_version) > 0 AND var_pop(header_optional_major_linker_version) > 0 THEN corr(header_optional_major_image_version, header_optional_major_linker_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_image_version' AS a, 'header_optional_minor_linker_version' AS b, CASE WHEN var_pop(header_optional_major_image_version) > 0 AND var_pop(header_optional_minor_linker_version) > 0 THEN corr(header_optional_major_image_version, header_optional_minor_linker_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_image_version' AS a, 'header_optional_major_operating_system_version' AS b, CASE WHEN var_pop(header_optional_major_image_version) > 0 AND var_pop(header_optional_major_operating_system_version) > 0 THEN corr(header_optional_major_image_version, header_optional_major_operating_system_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_image_version' AS a, 'header_optional_minor_operating_system_version' AS b, CASE WHEN var_pop(header_optional_major_image_version) > 0 AND var_pop(header_optional_minor_operating_system_version) > 0 THEN corr(header_optional_major_image_version, header_optional_minor_operating_system_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_image_version' AS a, 'header_optional_major_subsystem_version' AS b, CASE WHEN var_pop(header_optional_major_image_version) > 0 AND var_pop(header_optional_major_subsystem_version) > 0 THEN corr(header_optional_major_image_version, header_optional_major_subsystem_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_image_version' AS a, 'header_optional_minor_subsystem_version' AS b, CASE WHEN var_pop(header_optional_major_image_version) > 0 AND var_pop(header_optional_minor_subsystem_version) > 0 THEN corr(header_optional_major_image_version, header_optional_minor_subsystem_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_image_version' AS a, 'header_optional_sizeof_code' AS b, CASE WHEN var_pop(header_optional_major_image_version) > 0 AND var_pop(header_optional_sizeof_code) > 0 THEN corr(header_optional_major_image_version, header_optional_sizeof_code) END AS r FROM z  UNION ALL SELECT 'header_optional_major_image_version' AS a, 'header_optional_sizeof_headers' AS b, CASE WHEN var_pop(header_optional_major_image_version) > 0 AND var_pop(header_optional_sizeof_headers) > 0 THEN corr(header_optional_major_image_version, header_optional_sizeof_headers) END AS r FROM z  UNION ALL SELECT 'header_optional_major_image_version' AS a, 'header_optional_sizeof_heap_commit' AS b, CASE WHEN var_pop(header_optional_major_image_version) > 0 AND var_pop(header_optional_sizeof_heap_commit) > 0 THEN corr(header_optional_major_image_version, header_optional_sizeof_heap_commit) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_image_version' AS a, 'general_size' AS b, CASE WHEN var_pop(header_optional_minor_image_version) > 0 AND var_pop(general_size) > 0 THEN corr(header_optional_minor_image_version, general_size) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_image_version' AS a, 'general_vsize' AS b, CASE WHEN var_pop(header_optional_minor_image_version) > 0 AND var_pop(general_vsize) > 0 THEN corr(header_optional_minor_image_version, general_vsize) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_image_version' AS a, 'general_has_debug' AS b, CASE WHEN var_pop(header_optional_minor_image_version) > 0 AND var_pop(general_has_debug) > 0 THEN corr(header_optional_minor_image_version, general_has_debug) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_image_version' AS a, 'general_exports' AS b, CASE WHEN var_pop(header_optional_minor_image_version) > 0 AND var_pop(general_exports) > 0 THEN corr(header_optional_minor_image_version, general_exports) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_image_version' AS a, 'general_imports' AS b, CASE WHEN var_pop(header_optional_minor_image_version) > 0 AND var_pop(general_imports) > 0 THEN corr(header_optional_minor_image_version, general_imports) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_image_version' AS a, 'general_has_relocations' AS b, CASE WHEN var_pop(header_optional_minor_image_version) > 0 AND var_pop(general_has_relocations) > 0 THEN corr(header_optional_minor_image_version, general_has_relocations) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_image_version' AS a, 'general_has_resources' AS b, CASE WHEN var_pop(header_optional_minor_image_version) > 0 AND var_pop(general_has_resources) > 0 THEN corr(header_optional_minor_image_version, general_has_resources) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_image_version' AS a, 'general_has_signature' AS b, CASE WHEN var_pop(header_optional_minor_image_version) > 0 AND var_pop(general_has_signature) > 0 THEN corr(header_optional_minor_image_version, general_has_signature) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_image_version' AS a, 'general_has_tls' AS b, CASE WHEN var_pop(header_optional_minor_image_version) > 0 AND var_pop(general_has_tls) > 0 THEN corr(header_optional_minor_image_version, general_has_tls) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_image_version' AS a, 'general_symbols' AS b, CASE WHEN var_pop(header_optional_minor_image_version) > 0 AND var_pop(general_symbols) > 0 THEN corr(header_optional_minor_image_version, general_symbols) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_image_version' AS a, 'header_coff_timestamp' AS b, CASE WHEN var_pop(header_optional_minor_image_version) > 0 AND var_pop(header_coff_timestamp) > 0 THEN corr(header_optional_minor_image_version, header_coff_timestamp) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_image_version' AS a, 'header_optional_major_image_version' AS b, CASE WHEN var_pop(header_optional_minor_image_version) > 0 AND var_pop(header_optional_major_image_version) > 0 THEN corr(header_optional_minor_image_version, header_optional_major_image_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_image_version' AS a, 'header_optional_minor_image_version' AS b, CASE WHEN var_pop(header_optional_minor_image_version) > 0 AND var_pop(header_optional_minor_image_version) > 0 THEN corr(header_optional_minor_image_version, header_optional_minor_image_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_image_version' AS a, 'header_optional_major_linker_version' AS b, CASE WHEN var_pop(header_optional_minor_image_version) > 0 AND var_pop(header_optional_major_linker_version) > 0 THEN corr(header_optional_minor_image_version, header_optional_major_linker_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_image_version' AS a, 'header_optional_minor_linker_version' AS b, CASE WHEN var_pop(header_optional_minor_image_version) > 0 AND var_pop(header_optional_minor_linker_version) > 0 THEN corr(header_optional_minor_image_version, header_optional_minor_linker_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_image_version' AS a, 'header_optional_major_operating_system_version' AS b, CASE WHEN var_pop(header_optional_minor_image_version) > 0 AND var_pop(header_optional_major_operating_system_version) > 0 THEN corr(header_optional_minor_image_version, header_optional_major_operating_system_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_image_version' AS a, 'header_optional_minor_operating_system_version' AS b, CASE WHEN var_pop(header_optional_minor_image_version) > 0 AND var_pop(header_optional_minor_operating_system_version) > 0 THEN corr(header_optional_minor_image_version, header_optional_minor_operating_system_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_image_version' AS a, 'header_optional_major_subsystem_version' AS b, CASE WHEN var_pop(header_optional_minor_image_version) > 0 AND var_pop(header_optional_major_subsystem_version) > 0 THEN corr(header_optional_minor_image_version, header_optional_major_subsystem_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_image_version' AS a, 'header_optional_minor_subsystem_version' AS b, CASE WHEN var_pop(header_optional_minor_image_version) > 0 AND var_pop(header_optional_minor_subsystem_version) > 0 THEN corr(header_optional_minor_image_version, header_optional_minor_subsystem_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_image_version' AS a, 'header_optional_sizeof_code' AS b, CASE WHEN var_pop(header_optional_minor_image_version) > 0 AND var_pop(header_optional_sizeof_code) > 0 THEN corr(header_optional_minor_image_version, header_optional_sizeof_code) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_image_version' AS a, 'header_optional_sizeof_headers' AS b, CASE WHEN var_pop(header_optional_minor_image_version) > 0 AND var_pop(header_optional_sizeof_headers) > 0 THEN corr(header_optional_minor_image_version, header_optional_sizeof_headers) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_image_version' AS a, 'header_optional_sizeof_heap_commit' AS b, CASE WHEN var_pop(header_optional_minor_image_version) > 0 AND var_pop(header_optional_sizeof_heap_commit) > 0 THEN corr(header_optional_minor_image_version, header_optional_sizeof_heap_commit) END AS r FROM z  UNION ALL SELECT 'header_optional_major_linker_version' AS a, 'general_size' AS b, CASE WHEN var_pop(header_optional_major_linker_version) > 0 AND var_pop(general_size) > 0 THEN corr(header_optional_major_linker_version, general_size) END AS r FROM z  UNION ALL SELECT 'header_optional_major_linker_version' AS a, 'general_vsize' AS b, CASE WHEN var_pop(header_optional_major_linker_version) > 0 AND var_pop(general_vsize) > 0 THEN corr(header_optional_major_linker_version, general_vsize) END AS r FROM z  UNION ALL SELECT 'header_optional_major_linker_version' AS a, 'general_has_debug' AS b, CASE WHEN var_pop(header_optional_major_linker_version) > 0 AND var_pop(general_has_debug) > 0 THEN corr(header_optional_major_linker_version, general_has_debug) END AS r FROM z  UNION ALL SELECT 'header_optional_major_linker_version' AS a, 'general_exports' AS b, CASE WHEN var_pop(header_optional_major_linker_version) > 0 AND var_pop(general_exports) > 0 THEN corr(header_optional_major_linker_version, general_exports) END AS r FROM z  UNION ALL SELECT 'header_optional_major_linker_version' AS a, 'general_imports' AS b, CASE WHEN var_pop(header_optional_major_linker_version) > 0 AND var_pop(general_imports) > 0 THEN corr(header_optional_major_linker_version, general_imports) END AS r FROM z  UNION ALL SELECT 'header_optional_major_linker_version' AS a, 'general_has_relocations' AS b, CASE WHEN var_pop(header_optional_major_linker_version) > 0 AND var_pop(general_has_relocations) > 0 THEN corr(header_optional_major_linker_version, general_has_relocations) END AS r FROM z  UNION ALL SELECT 'header_optional_major_linker_version' AS a, 'general_has_resources' AS b, CASE WHEN var_pop(header_optional_major_linker_version) > 0 AND var_pop(general_has_resources) > 0 THEN corr(header_optional_major_linker_version, general_has_resources) END AS r FROM z  UNION ALL SELECT 'header_optional_major_linker_version' AS a, 'general_has_signature' AS b, CASE WHEN var_pop(header_optional_major_linker_version) > 0 AND var_pop(general_has_signature) > 0 THEN corr(header_optional_major_linker_version, general_has_signature) END AS r FROM z  UNION ALL SELECT 'header_optional_major_linker_version' AS a, 'general_has_tls' AS b, CASE WHEN var_pop(header_optional_major_linker_version) > 0 AND var_pop(general_has_tls) > 0 THEN corr(header_optional_major_linker_version, general_has_tls) END AS r FROM z  UNION ALL SELECT 'header_optional_major_linker_version' AS a, 'general_symbols' AS b, CASE WHEN var_pop(header_optional_major_linker_version) > 0 AND var_pop(general_symbols) > 0 THEN corr(header_optional_major_linker_version, general_symbols) END AS r FROM z  UNION ALL SELECT 'header_optional_major_linker_version' AS a, 'header_coff_timestamp' AS b, CASE WHEN var_pop(header_optional_major_linker_version) > 0 AND var_pop(header_coff_timestamp) > 0 THEN corr(header_optional_major_linker_version, header_coff_timestamp) END AS r FROM z  UNION ALL SELECT 'header_optional_major_linker_version' AS a, 'header_optional_major_image_version' AS b, CASE WHEN var_pop(header_optional_major_linker_version) > 0 AND var_pop(header_optional_major_image_version) > 0 THEN corr(header_optional_major_linker_version, header_optional_major_image_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_linker_version' AS a, 'header_optional_minor_image_version' AS b, CASE WHEN var_pop(header_optional_major_linker_version) > 0 AND var_pop(header_optional_minor_image_version) > 0 THEN corr(header_optional_major_linker_version, header_optional_minor_image_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_linker_version' AS a, 'header_optional_major_linker_version' AS b, CASE WHEN var_pop(header_optional_major_linker_version) > 0 AND var_pop(header_optional_major_linker_version) > 0 THEN corr(header_optional_major_linker_version, header_optional_major_linker_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_linker_version' AS a, 'header_optional_minor_linker_version' AS b, CASE WHEN var_pop(header_optional_major_linker_version) > 0 AND var_pop(header_optional_minor_linker_version) > 0 THEN corr(header_optional_major_linker_version, header_optional_minor_linker_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_linker_version' AS a, 'header_optional_major_operating_system_version' AS b, CASE WHEN var_pop(header_optional_major_linker_version) > 0 AND var_pop(header_optional_major_operating_system_version) > 0 THEN corr(header_optional_major_linker_version, header_optional_major_operating_system_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_linker_version' AS a, 'header_optional_minor_operating_system_version' AS b, CASE WHEN var_pop(header_optional_major_linker_version) > 0 AND var_pop(header_optional_minor_operating_system_version) > 0 THEN corr(header_optional_major_linker_version, header_optional_minor_operating_system_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_linker_version' AS a, 'header_optional_major_subsystem_version' AS b, CASE WHEN var_pop(header_optional_major_linker_version) > 0 AND var_pop(header_optional_major_subsystem_version) > 0 THEN corr(header_optional_major_linker_version, header_optional_major_subsystem_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_linker_version' AS a, 'header_optional_minor_subsystem_version' AS b, CASE WHEN var_pop(header_optional_major_linker_version) > 0 AND var_pop(header_optional_minor_subsystem_version) > 0 THEN corr(header_optional_major_linker_version, header_optional_minor_subsystem_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_linker_version' AS a, 'header_optional_sizeof_code' AS b, CASE WHEN var_pop(header_optional_major_linker_version) > 0 AND var_pop(header_optional_sizeof_code) > 0 THEN corr(header_optional_major_linker_version, header_optional_sizeof_code) END AS r FROM z  UNION ALL SELECT 'header_optional_major_linker_version' AS a, 'header_optional_sizeof_headers' AS b, CASE WHEN var_pop(header_optional_major_linker_version) > 0 AND var_pop(header_optional_sizeof_headers) > 0 THEN corr(header_optional_major_linker_version, header_optional_sizeof_headers) END AS r FROM z  UNION ALL SELECT 'header_optional_major_linker_version' AS a, 'header_optional_sizeof_heap_commit' AS b, CASE WHEN var_pop(header_optional_major_linker_version) > 0 AND var_pop(header_optional_sizeof_heap_commit) > 0 THEN corr(header_optional_major_linker_version, header_optional_sizeof_heap_commit) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_linker_version' AS a, 'general_size' AS b, CASE WHEN var_pop(header_optional_minor_linker_version) > 0 AND var_pop(general_size) > 0 THEN corr(header_optional_minor_linker_version, general_size) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_linker_version' AS a, 'general_vsize' AS b, CASE WHEN var_pop(header_optional_minor_linker_version) > 0 AND var_pop(general_vsize) > 0 THEN corr(header_optional_minor_linker_version, general_vsize) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_linker_version' AS a, 'general_has_debug' AS b, CASE WHEN var_pop(header_optional_minor_linker_version) > 0 AND var_pop(general_has_debug) > 0 THEN corr(header_optional_minor_linker_version, general_has_debug) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_linker_version' AS a, 'general_exports' AS b, CASE WHEN var_pop(header_optional_minor_linker_version) > 0 AND var_pop(general_exports) > 0 THEN corr(header_optional_minor_linker_version, general_exports) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_linker_version' AS a, 'general_imports' AS b, CASE WHEN var_pop(header_optional_minor_linker_version) > 0 AND var_pop(general_imports) > 0 THEN corr(header_optional_minor_linker_version, general_imports) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_linker_version' AS a, 'general_has_relocations' AS b, CASE WHEN var_pop(header_optional_minor_linker_version) > 0 AND var_pop(general_has_relocations) > 0 THEN corr(header_optional_minor_linker_version, general_has_relocations) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_linker_version' AS a, 'general_has_resources' AS b, CASE WHEN var_pop(header_optional_minor_linker_version) > 0 AND var_pop(general_has_resources) > 0 THEN corr(header_optional_minor_linker_version, general_has_resources) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_linker_version' AS a, 'general_has_signature' AS b, CASE WHEN var_pop(header_optional_minor_linker_version) > 0 AND var_pop(general_has_signature) > 0 THEN corr(header_optional_minor_linker_version, general_has_signature) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_linker_version' AS a, 'general_has_tls' AS b, CASE WHEN var_pop(header_optional_minor_linker_version) > 0 AND var_pop(general_has_tls) > 0 THEN corr(header_optional_minor_linker_version, general_has_tls) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_linker_version' AS a, 'general_symbols' AS b, CASE WHEN var_pop(header_optional_minor_linker_version) > 0 AND var_pop(general_symbols) > 0 THEN corr(header_optional_minor_linker_version, general_symbols) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_linker_version' AS a, 'header_coff_timestamp' AS b, CASE WHEN var_pop(header_optional_minor_linker_version) > 0 AND var_pop(header_coff_timestamp) > 0 THEN corr(header_optional_minor_linker_version, header_coff_timestamp) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_linker_version' AS a, 'header_optional_major_image_version' AS b, CASE WHEN var_pop(header_optional_minor_linker_version) > 0 AND var_pop(header_optional_major_image_version) > 0 THEN corr(header_optional_minor_linker_version, header_optional_major_image_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_linker_version' AS a, 'header_optional_minor_image_version' AS b, CASE WHEN var_pop(header_optional_minor_linker_version) > 0 AND var_pop(header_optional_minor_image_version) > 0 THEN corr(header_optional_minor_linker_version, header_optional_minor_image_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_linker_version' AS a, 'header_optional_major_linker_version' AS b, CASE WHEN var_pop(header_optional_minor_linker_version) > 0 AND var_pop(header_optional_major_linker_version) > 0 THEN corr(header_optional_minor_linker_version, header_optional_major_linker_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_linker_version' AS a, 'header_optional_minor_linker_version' AS b, CASE WHEN var_pop(header_optional_minor_linker_version) > 0 AND var_pop(header_optional_minor_linker_version) > 0 THEN corr(header_optional_minor_linker_version, header_optional_minor_linker_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_linker_version' AS a, 'header_optional_major_operating_system_version' AS b, CASE WHEN var_pop(header_optional_minor_linker_version) > 0 AND var_pop(header_optional_major_operating_system_version) > 0 THEN corr(header_optional_minor_linker_version, header_optional_major_operating_system_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_linker_version' AS a, 'header_optional_minor_operating_system_version' AS b, CASE WHEN var_pop(header_optional_minor_linker_version) > 0 AND var_pop(header_optional_minor_operating_system_version) > 0 THEN corr(header_optional_minor_linker_version, header_optional_minor_operating_system_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_linker_version' AS a, 'header_optional_major_subsystem_version' AS b, CASE WHEN var_pop(header_optional_minor_linker_version) > 0 AND var_pop(header_optional_major_subsystem_version) > 0 THEN corr(header_optional_minor_linker_version, header_optional_major_subsystem_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_linker_version' AS a, 'header_optional_minor_subsystem_version' AS b, CASE WHEN var_pop(header_optional_minor_linker_version) > 0 AND var_pop(header_optional_minor_subsystem_version) > 0 THEN corr(header_optional_minor_linker_version, header_optional_minor_subsystem_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_linker_version' AS a, 'header_optional_sizeof_code' AS b, CASE WHEN var_pop(header_optional_minor_linker_version) > 0 AND var_pop(header_optional_sizeof_code) > 0 THEN corr(header_optional_minor_linker_version, header_optional_sizeof_code) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_linker_version' AS a, 'header_optional_sizeof_headers' AS b, CASE WHEN var_pop(header_optional_minor_linker_version) > 0 AND var_pop(header_optional_sizeof_headers) > 0 THEN corr(header_optional_minor_linker_version, header_optional_sizeof_headers) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_linker_version' AS a, 'header_optional_sizeof_heap_commit' AS b, CASE WHEN var_pop(header_optional_minor_linker_version) > 0 AND var_pop(header_optional_sizeof_heap_commit) > 0 THEN corr(header_optional_minor_linker_version, header_optional_sizeof_heap_commit) END AS r FROM z  UNION ALL SELECT 'header_optional_major_operating_system_version' AS a, 'general_size' AS b, CASE WHEN var_pop(header_optional_major_operating_system_version) > 0 AND var_pop(general_size) > 0 THEN corr(header_optional_major_operating_system_version, general_size) END AS r FROM z  UNION ALL SELECT 'header_optional_major_operating_system_version' AS a, 'general_vsize' AS b, CASE WHEN var_pop(header_optional_major_operating_system_version) > 0 AND var_pop(general_vsize) > 0 THEN corr(header_optional_major_operating_system_version, general_vsize) END AS r FROM z  UNION ALL SELECT 'header_optional_major_operating_system_version' AS a, 'general_has_debug' AS b, CASE WHEN var_pop(header_optional_major_operating_system_version) > 0 AND var_pop(general_has_debug) > 0 THEN corr(header_optional_major_operating_system_version, general_has_debug) END AS r FROM z  UNION ALL SELECT 'header_optional_major_operating_system_version' AS a, 'general_exports' AS b, CASE WHEN var_pop(header_optional_major_operating_system_version) > 0 AND var_pop(general_exports) > 0 THEN corr(header_optional_major_operating_system_version, general_exports) END AS r FROM z  UNION ALL SELECT 'header_optional_major_operating_system_version' AS a, 'general_imports' AS b, CASE WHEN var_pop(header_optional_major_operating_system_version) > 0 AND var_pop(general_imports) > 0 THEN corr(header_optional_major_operating_system_version, general_imports) END AS r FROM z  UNION ALL SELECT 'header_optional_major_operating_system_version' AS a, 'general_has_relocations' AS b, CASE WHEN var_pop(header_optional_major_operating_system_version) > 0 AND var_pop(general_has_relocations) > 0 THEN corr(header_optional_major_operating_system_version, general_has_relocations) END AS r FROM z  UNION ALL SELECT 'header_optional_major_operating_system_version' AS a, 'general_has_resources' AS b, CASE WHEN var_pop(header_optional_major_operating_system_version) > 0 AND var_pop(general_has_resources) > 0 THEN corr(header_optional_major_operating_system_version, general_has_resources) END AS r FROM z  UNION ALL SELECT 'header_optional_major_operating_system_version' AS a, 'general_has_signature' AS b, CASE WHEN var_pop(header_optional_major_operating_system_version) > 0 AND var_pop(general_has_signature) > 0 THEN corr(header_optional_major_operating_system_version, general_has_signature) END AS r FROM z  UNION ALL SELECT 'header_optional_major_operating_system_version' AS a, 'general_has_tls' AS b, CASE WHEN var_pop(header_optional_major_operating_system_version) > 0 AND var_pop(general_has_tls) > 0 THEN corr(header_optional_major_operating_system_version, general_has_tls) END AS r FROM z  UNION ALL SELECT 'header_optional_major_operating_system_version' AS a, 'general_symbols' AS b, CASE WHEN var_pop(header_optional_major_operating_system_version) > 0 AND var_pop(general_symbols) > 0 THEN corr(header_optional_major_operating_system_version, general_symbols) END AS r FROM z  UNION ALL SELECT 'header_optional_major_operating_system_version' AS a, 'header_coff_timestamp' AS b, CASE WHEN var_pop(header_optional_major_operating_system_version) > 0 AND var_pop(header_coff_timestamp) > 0 THEN corr(header_optional_major_operating_system_version, header_coff_timestamp) END AS r FROM z  UNION ALL SELECT 'header_optional_major_operating_system_version' AS a, 'header_optional_major_image_version' AS b, CASE WHEN var_pop(header_optional_major_operating_system_version) > 0 AND var_pop(header_optional_major_image_version) > 0 THEN corr(header_optional_major_operating_system_version, header_optional_major_image_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_operating_system_version' AS a, 'header_optional_minor_image_version' AS b, CASE WHEN var_pop(header_optional_major_operating_system_version) > 0 AND var_pop(header_optional_minor_image_version) > 0 THEN corr(header_optional_major_operating_system_version, header_optional_minor_image_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_operating_system_version' AS a, 'header_optional_major_linker_version' AS b, CASE WHEN var_pop(header_optional_major_operating_system_version) > 0 AND var_pop(header_optional_major_linker_version) > 0 THEN corr(header_optional_major_operating_system_version, header_optional_major_linker_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_operating_system_version' AS a, 'header_optional_minor_linker_version' AS b, CASE WHEN var_pop(header_optional_major_operating_system_version) > 0 AND var_pop(header_optional_minor_linker_version) > 0 THEN corr(header_optional_major_operating_system_version, header_optional_minor_linker_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_operating_system_version' AS a, 'header_optional_major_operating_system_version' AS b, CASE WHEN var_pop(header_optional_major_operating_system_version) > 0 AND var_pop(header_optional_major_operating_system_version) > 0 THEN corr(header_optional_major_operating_system_version, header_optional_major_operating_system_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_operating_system_version' AS a, 'header_optional_minor_operating_system_version' AS b, CASE WHEN var_pop(header_optional_major_operating_system_version) > 0 AND var_pop(header_optional_minor_operating_system_version) > 0 THEN corr(header_optional_major_operating_system_version, header_optional_minor_operating_system_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_operating_system_version' AS a, 'header_optional_major_subsystem_version' AS b, CASE WHEN var_pop(header_optional_major_operating_system_version) > 0 AND var_pop(header_optional_major_subsystem_version) > 0 THEN corr(header_optional_major_operating_system_version, header_optional_major_subsystem_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_operating_system_version' AS a, 'header_optional_minor_subsystem_version' AS b, CASE WHEN var_pop(header_optional_major_operating_system_version) > 0 AND var_pop(header_optional_minor_subsystem_version) > 0 THEN corr(header_optional_major_operating_system_version, header_optional_minor_subsystem_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_operating_system_version' AS a, 'header_optional_sizeof_code' AS b, CASE WHEN var_pop(header_optional_major_operating_system_version) > 0 AND var_pop(header_optional_sizeof_code) > 0 THEN corr(header_optional_major_operating_system_version, header_optional_sizeof_code) END AS r FROM z  UNION ALL SELECT 'header_optional_major_operating_system_version' AS a, 'header_optional_sizeof_headers' AS b, CASE WHEN var_pop(header_optional_major_operating_system_version) > 0 AND var_pop(header_optional_sizeof_headers) > 0 THEN corr(header_optional_major_operating_system_version, header_optional_sizeof_headers) END AS r FROM z  UNION ALL SELECT 'header_optional_major_operating_system_version' AS a, 'header_optional_sizeof_heap_commit' AS b, CASE WHEN var_pop(header_optional_major_operating_system_version) > 0 AND var_pop(header_optional_sizeof_heap_commit) > 0 THEN corr(header_optional_major_operating_system_version, header_optional_sizeof_heap_commit) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_operating_system_version' AS a, 'general_size' AS b, CASE WHEN var_pop(header_optional_minor_operating_system_version) > 0 AND var_pop(general_size) > 0 THEN corr(header_optional_minor_operating_system_version, general_size) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_operating_system_version' AS a, 'general_vsize' AS b, CASE WHEN var_pop(header_optional_minor_operating_system_version) > 0 AND var_pop(general_vsize) > 0 THEN corr(header_optional_minor_operating_system_version, general_vsize) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_operating_system_version' AS a, 'general_has_debug' AS b, CASE WHEN var_pop(header_optional_minor_operating_system_version) > 0 AND var_pop(general_has_debug) > 0 THEN corr(header_optional_minor_operating_system_version, general_has_debug) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_operating_system_version' AS a, 'general_exports' AS b, CASE WHEN var_pop(header_optional_minor_operating_system_version) > 0 AND var_pop(general_exports) > 0 THEN corr(header_optional_minor_operating_system_version, general_exports) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_operating_system_version' AS a, 'general_imports' AS b, CASE WHEN var_pop(header_optional_minor_operating_system_version) > 0 AND var_pop(general_imports) > 0 THEN corr(header_optional_minor_operating_system_version, general_imports) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_operating_system_version' AS a, 'general_has_relocations' AS b, CASE WHEN var_pop(header_optional_minor_operating_system_version) > 0 AND var_pop(general_has_relocations) > 0 THEN corr(header_optional_minor_operating_system_version, general_has_relocations) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_operating_system_version' AS a, 'general_has_resources' AS b, CASE WHEN var_pop(header_optional_minor_operating_system_version) > 0 AND var_pop(general_has_resources) > 0 THEN corr(header_optional_minor_operating_system_version, general_has_resources) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_operating_system_version' AS a, 'general_has_signature' AS b, CASE WHEN var_pop(header_optional_minor_operating_system_version) > 0 AND var_pop(general_has_signature) > 0 THEN corr(header_optional_minor_operating_system_version, general_has_signature) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_operating_system_version' AS a, 'general_has_tls' AS b, CASE WHEN var_pop(header_optional_minor_operating_system_version) > 0 AND var_pop(general_has_tls) > 0 THEN corr(header_optional_minor_operating_system_version, general_has_tls) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_operating_system_version' AS a, 'general_symbols' AS b, CASE WHEN var_pop(header_optional_minor_operating_system_version) > 0 AND var_pop(general_symbols) > 0 THEN corr(header_optional_minor_operating_system_version, general_symbols) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_operating_system_version' AS a, 'header_coff_timestamp' AS b, CASE WHEN var_pop(header_optional_minor_operating_system_version) > 0 AND var_pop(header_coff_timestamp) > 0 THEN corr(header_optional_minor_operating_system_version, header_coff_timestamp) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_operating_system_version' AS a, 'header_optional_major_image_version' AS b, CASE WHEN var_pop(header_optional_minor_operating_system_version) > 0 AND var_pop(header_optional_major_image_version) > 0 THEN corr(header_optional_minor_operating_system_version, header_optional_major_image_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_operating_system_version' AS a, 'header_optional_minor_image_version' AS b, CASE WHEN var_pop(header_optional_minor_operating_system_version) > 0 AND var_pop(header_optional_minor_image_version) > 0 THEN corr(header_optional_minor_operating_system_version, header_optional_minor_image_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_operating_system_version' AS a, 'header_optional_major_linker_version' AS b, CASE WHEN var_pop(header_optional_minor_operating_system_version) > 0 AND var_pop(header_optional_major_linker_version) > 0 THEN corr(header_optional_minor_operating_system_version, header_optional_major_linker_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_operating_system_version' AS a, 'header_optional_minor_linker_version' AS b, CASE WHEN var_pop(header_optional_minor_operating_system_version) > 0 AND var_pop(header_optional_minor_linker_version) > 0 THEN corr(header_optional_minor_operating_system_version, header_optional_minor_linker_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_operating_system_version' AS a, 'header_optional_major_operating_system_version' AS b, CASE WHEN var_pop(header_optional_minor_operating_system_version) > 0 AND var_pop(header_optional_major_operating_system_version) > 0 THEN corr(header_optional_minor_operating_system_version, header_optional_major_operating_system_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_operating_system_version' AS a, 'header_optional_minor_operating_system_version' AS b, CASE WHEN var_pop(header_optional_minor_operating_system_version) > 0 AND var_pop(header_optional_minor_operating_system_version) > 0 THEN corr(header_optional_minor_operating_system_version, header_optional_minor_operating_system_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_operating_system_version' AS a, 'header_optional_major_subsystem_version' AS b, CASE WHEN var_pop(header_optional_minor_operating_system_version) > 0 AND var_pop(header_optional_major_subsystem_version) > 0 THEN corr(header_optional_minor_operating_system_version, header_optional_major_subsystem_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_operating_system_version' AS a, 'header_optional_minor_subsystem_version' AS b, CASE WHEN var_pop(header_optional_minor_operating_system_version) > 0 AND var_pop(header_optional_minor_subsystem_version) > 0 THEN corr(header_optional_minor_operating_system_version, header_optional_minor_subsystem_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_operating_system_version' AS a, 'header_optional_sizeof_code' AS b, CASE WHEN var_pop(header_optional_minor_operating_system_version) > 0 AND var_pop(header_optional_sizeof_code) > 0 THEN corr(header_optional_minor_operating_system_version, header_optional_sizeof_code) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_operating_system_version' AS a, 'header_optional_sizeof_headers' AS b, CASE WHEN var_pop(header_optional_minor_operating_system_version) > 0 AND var_pop(header_optional_sizeof_headers) > 0 THEN corr(header_optional_minor_operating_system_version, header_optional_sizeof_headers) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_operating_system_version' AS a, 'header_optional_sizeof_heap_commit' AS b, CASE WHEN var_pop(header_optional_minor_operating_system_version) > 0 AND var_pop(header_optional_sizeof_heap_commit) > 0 THEN corr(header_optional_minor_operating_system_version, header_optional_sizeof_heap_commit) END AS r FROM z  UNION ALL SELECT 'header_optional_major_subsystem_version' AS a, 'general_size' AS b, CASE WHEN var_pop(header_optional_major_subsystem_version) > 0 AND var_pop(general_size) > 0 THEN corr(header_optional_major_subsystem_version, general_size) END AS r FROM z  UNION ALL SELECT 'header_optional_major_subsystem_version' AS a, 'general_vsize' AS b, CASE WHEN var_pop(header_optional_major_subsystem_version) > 0 AND var_pop(general_vsize) > 0 THEN corr(header_optional_major_subsystem_version, general_vsize) END AS r FROM z  UNION ALL SELECT 'header_optional_major_subsystem_version' AS a, 'general_has_debug' AS b, CASE WHEN var_pop(header_optional_major_subsystem_version) > 0 AND var_pop(general_has_debug) > 0 THEN corr(header_optional_major_subsystem_version, general_has_debug) END AS r FROM z  UNION ALL SELECT 'header_optional_major_subsystem_version' AS a, 'general_exports' AS b, CASE WHEN var_pop(header_optional_major_subsystem_version) > 0 AND var_pop(general_exports) > 0 THEN corr(header_optional_major_subsystem_version, general_exports) END AS r FROM z  UNION ALL SELECT 'header_optional_major_subsystem_version' AS a, 'general_imports' AS b, CASE WHEN var_pop(header_optional_major_subsystem_version) > 0 AND var_pop(general_imports) > 0 THEN corr(header_optional_major_subsystem_version, general_imports) END AS r FROM z  UNION ALL SELECT 'header_optional_major_subsystem_version' AS a, 'general_has_relocations' AS b, CASE WHEN var_pop(header_optional_major_subsystem_version) > 0 AND var_pop(general_has_relocations) > 0 THEN corr(header_optional_major_subsystem_version, general_has_relocations) END AS r FROM z  UNION ALL SELECT 'header_optional_major_subsystem_version' AS a, 'general_has_resources' AS b, CASE WHEN var_pop(header_optional_major_subsystem_version) > 0 AND var_pop(general_has_resources) > 0 THEN corr(header_optional_major_subsystem_version, general_has_resources) END AS r FROM z  UNION ALL SELECT 'header_optional_major_subsystem_version' AS a, 'general_has_signature' AS b, CASE WHEN var_pop(header_optional_major_subsystem_version) > 0 AND var_pop(general_has_signature) > 0 THEN corr(header_optional_major_subsystem_version, general_has_signature) END AS r FROM z  UNION ALL SELECT 'header_optional_major_subsystem_version' AS a, 'general_has_tls' AS b, CASE WHEN var_pop(header_optional_major_subsystem_version) > 0 AND var_pop(general_has_tls) > 0 THEN corr(header_optional_major_subsystem_version, general_has_tls) END AS r FROM z  UNION ALL SELECT 'header_optional_major_subsystem_version' AS a, 'general_symbols' AS b, CASE WHEN var_pop(header_optional_major_subsystem_version) > 0 AND var_pop(general_symbols) > 0 THEN corr(header_optional_major_subsystem_version, general_symbols) END AS r FROM z  UNION ALL SELECT 'header_optional_major_subsystem_version' AS a, 'header_coff_timestamp' AS b, CASE WHEN var_pop(header_optional_major_subsystem_version) > 0 AND var_pop(header_coff_timestamp) > 0 THEN corr(header_optional_major_subsystem_version, header_coff_timestamp) END AS r FROM z  UNION ALL SELECT 'header_optional_major_subsystem_version' AS a, 'header_optional_major_image_version' AS b, CASE WHEN var_pop(header_optional_major_subsystem_version) > 0 AND var_pop(header_optional_major_image_version) > 0 THEN corr(header_optional_major_subsystem_version, header_optional_major_image_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_subsystem_version' AS a, 'header_optional_minor_image_version' AS b, CASE WHEN var_pop(header_optional_major_subsystem_version) > 0 AND var_pop(header_optional_minor_image_version) > 0 THEN corr(header_optional_major_subsystem_version, header_optional_minor_image_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_subsystem_version' AS a, 'header_optional_major_linker_version' AS b, CASE WHEN var_pop(header_optional_major_subsystem_version) > 0 AND var_pop(header_optional_major_linker_version) > 0 THEN corr(header_optional_major_subsystem_version, header_optional_major_linker_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_subsystem_version' AS a, 'header_optional_minor_linker_version' AS b, CASE WHEN var_pop(header_optional_major_subsystem_version) > 0 AND var_pop(header_optional_minor_linker_version) > 0 THEN corr(header_optional_major_subsystem_version, header_optional_minor_linker_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_subsystem_version' AS a, 'header_optional_major_operating_system_version' AS b, CASE WHEN var_pop(header_optional_major_subsystem_version) > 0 AND var_pop(header_optional_major_operating_system_version) > 0 THEN corr(header_optional_major_subsystem_version, header_optional_major_operating_system_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_subsystem_version' AS a, 'header_optional_minor_operating_system_version' AS b, CASE WHEN var_pop(header_optional_major_subsystem_version) > 0 AND var_pop(header_optional_minor_operating_system_version) > 0 THEN corr(header_optional_major_subsystem_version, header_optional_minor_operating_system_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_subsystem_version' AS a, 'header_optional_major_subsystem_version' AS b, CASE WHEN var_pop(header_optional_major_subsystem_version) > 0 AND var_pop(header_optional_major_subsystem_version) > 0 THEN corr(header_optional_major_subsystem_version, header_optional_major_subsystem_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_subsystem_version' AS a, 'header_optional_minor_subsystem_version' AS b, CASE WHEN var_pop(header_optional_major_subsystem_version) > 0 AND var_pop(header_optional_minor_subsystem_version) > 0 THEN corr(header_optional_major_subsystem_version, header_optional_minor_subsystem_version) END AS r FROM z  UNION ALL SELECT 'header_optional_major_subsystem_version' AS a, 'header_optional_sizeof_code' AS b, CASE WHEN var_pop(header_optional_major_subsystem_version) > 0 AND var_pop(header_optional_sizeof_code) > 0 THEN corr(header_optional_major_subsystem_version, header_optional_sizeof_code) END AS r FROM z  UNION ALL SELECT 'header_optional_major_subsystem_version' AS a, 'header_optional_sizeof_headers' AS b, CASE WHEN var_pop(header_optional_major_subsystem_version) > 0 AND var_pop(header_optional_sizeof_headers) > 0 THEN corr(header_optional_major_subsystem_version, header_optional_sizeof_headers) END AS r FROM z  UNION ALL SELECT 'header_optional_major_subsystem_version' AS a, 'header_optional_sizeof_heap_commit' AS b, CASE WHEN var_pop(header_optional_major_subsystem_version) > 0 AND var_pop(header_optional_sizeof_heap_commit) > 0 THEN corr(header_optional_major_subsystem_version, header_optional_sizeof_heap_commit) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_subsystem_version' AS a, 'general_size' AS b, CASE WHEN var_pop(header_optional_minor_subsystem_version) > 0 AND var_pop(general_size) > 0 THEN corr(header_optional_minor_subsystem_version, general_size) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_subsystem_version' AS a, 'general_vsize' AS b, CASE WHEN var_pop(header_optional_minor_subsystem_version) > 0 AND var_pop(general_vsize) > 0 THEN corr(header_optional_minor_subsystem_version, general_vsize) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_subsystem_version' AS a, 'general_has_debug' AS b, CASE WHEN var_pop(header_optional_minor_subsystem_version) > 0 AND var_pop(general_has_debug) > 0 THEN corr(header_optional_minor_subsystem_version, general_has_debug) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_subsystem_version' AS a, 'general_exports' AS b, CASE WHEN var_pop(header_optional_minor_subsystem_version) > 0 AND var_pop(general_exports) > 0 THEN corr(header_optional_minor_subsystem_version, general_exports) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_subsystem_version' AS a, 'general_imports' AS b, CASE WHEN var_pop(header_optional_minor_subsystem_version) > 0 AND var_pop(general_imports) > 0 THEN corr(header_optional_minor_subsystem_version, general_imports) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_subsystem_version' AS a, 'general_has_relocations' AS b, CASE WHEN var_pop(header_optional_minor_subsystem_version) > 0 AND var_pop(general_has_relocations) > 0 THEN corr(header_optional_minor_subsystem_version, general_has_relocations) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_subsystem_version' AS a, 'general_has_resources' AS b, CASE WHEN var_pop(header_optional_minor_subsystem_version) > 0 AND var_pop(general_has_resources) > 0 THEN corr(header_optional_minor_subsystem_version, general_has_resources) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_subsystem_version' AS a, 'general_has_signature' AS b, CASE WHEN var_pop(header_optional_minor_subsystem_version) > 0 AND var_pop(general_has_signature) > 0 THEN corr(header_optional_minor_subsystem_version, general_has_signature) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_subsystem_version' AS a, 'general_has_tls' AS b, CASE WHEN var_pop(header_optional_minor_subsystem_version) > 0 AND var_pop(general_has_tls) > 0 THEN corr(header_optional_minor_subsystem_version, general_has_tls) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_subsystem_version' AS a, 'general_symbols' AS b, CASE WHEN var_pop(header_optional_minor_subsystem_version) > 0 AND var_pop(general_symbols) > 0 THEN corr(header_optional_minor_subsystem_version, general_symbols) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_subsystem_version' AS a, 'header_coff_timestamp' AS b, CASE WHEN var_pop(header_optional_minor_subsystem_version) > 0 AND var_pop(header_coff_timestamp) > 0 THEN corr(header_optional_minor_subsystem_version, header_coff_timestamp) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_subsystem_version' AS a, 'header_optional_major_image_version' AS b, CASE WHEN var_pop(header_optional_minor_subsystem_version) > 0 AND var_pop(header_optional_major_image_version) > 0 THEN corr(header_optional_minor_subsystem_version, header_optional_major_image_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_subsystem_version' AS a, 'header_optional_minor_image_version' AS b, CASE WHEN var_pop(header_optional_minor_subsystem_version) > 0 AND var_pop(header_optional_minor_image_version) > 0 THEN corr(header_optional_minor_subsystem_version, header_optional_minor_image_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_subsystem_version' AS a, 'header_optional_major_linker_version' AS b, CASE WHEN var_pop(header_optional_minor_subsystem_version) > 0 AND var_pop(header_optional_major_linker_version) > 0 THEN corr(header_optional_minor_subsystem_version, header_optional_major_linker_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_subsystem_version' AS a, 'header_optional_minor_linker_version' AS b, CASE WHEN var_pop(header_optional_minor_subsystem_version) > 0 AND var_pop(header_optional_minor_linker_version) > 0 THEN corr(header_optional_minor_subsystem_version, header_optional_minor_linker_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_subsystem_version' AS a, 'header_optional_major_operating_system_version' AS b, CASE WHEN var_pop(header_optional_minor_subsystem_version) > 0 AND var_pop(header_optional_major_operating_system_version) > 0 THEN corr(header_optional_minor_subsystem_version, header_optional_major_operating_system_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_subsystem_version' AS a, 'header_optional_minor_operating_system_version' AS b, CASE WHEN var_pop(header_optional_minor_subsystem_version) > 0 AND var_pop(header_optional_minor_operating_system_version) > 0 THEN corr(header_optional_minor_subsystem_version, header_optional_minor_operating_system_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_subsystem_version' AS a, 'header_optional_major_subsystem_version' AS b, CASE WHEN var_pop(header_optional_minor_subsystem_version) > 0 AND var_pop(header_optional_major_subsystem_version) > 0 THEN corr(header_optional_minor_subsystem_version, header_optional_major_subsystem_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_subsystem_version' AS a, 'header_optional_minor_subsystem_version' AS b, CASE WHEN var_pop(header_optional_minor_subsystem_version) > 0 AND var_pop(header_optional_minor_subsystem_version) > 0 THEN corr(header_optional_minor_subsystem_version, header_optional_minor_subsystem_version) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_subsystem_version' AS a, 'header_optional_sizeof_code' AS b, CASE WHEN var_pop(header_optional_minor_subsystem_version) > 0 AND var_pop(header_optional_sizeof_code) > 0 THEN corr(header_optional_minor_subsystem_version, header_optional_sizeof_code) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_subsystem_version' AS a, 'header_optional_sizeof_headers' AS b, CASE WHEN var_pop(header_optional_minor_subsystem_version) > 0 AND var_pop(header_optional_sizeof_headers) > 0 THEN corr(header_optional_minor_subsystem_version, header_optional_sizeof_headers) END AS r FROM z  UNION ALL SELECT 'header_optional_minor_subsystem_version' AS a, 'header_optional_sizeof_heap_commit' AS b, CASE WHEN var_pop(header_optional_minor_subsystem_version) > 0 AND var_pop(header_optional_sizeof_heap_commit) > 0 THEN corr(header_optional_minor_subsystem_version, header_optional_sizeof_heap_commit) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_code' AS a, 'general_size' AS b, CASE WHEN var_pop(header_optional_sizeof_code) > 0 AND var_pop(general_size) > 0 THEN corr(header_optional_sizeof_code, general_size) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_code' AS a, 'general_vsize' AS b, CASE WHEN var_pop(header_optional_sizeof_code) > 0 AND var_pop(general_vsize) > 0 THEN corr(header_optional_sizeof_code, general_vsize) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_code' AS a, 'general_has_debug' AS b, CASE WHEN var_pop(header_optional_sizeof_code) > 0 AND var_pop(general_has_debug) > 0 THEN corr(header_optional_sizeof_code, general_has_debug) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_code' AS a, 'general_exports' AS b, CASE WHEN var_pop(header_optional_sizeof_code) > 0 AND var_pop(general_exports) > 0 THEN corr(header_optional_sizeof_code, general_exports) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_code' AS a, 'general_imports' AS b, CASE WHEN var_pop(header_optional_sizeof_code) > 0 AND var_pop(general_imports) > 0 THEN corr(header_optional_sizeof_code, general_imports) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_code' AS a, 'general_has_relocations' AS b, CASE WHEN var_pop(header_optional_sizeof_code) > 0 AND var_pop(general_has_relocations) > 0 THEN corr(header_optional_sizeof_code, general_has_relocations) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_code' AS a, 'general_has_resources' AS b, CASE WHEN var_pop(header_optional_sizeof_code) > 0 AND var_pop(general_has_resources) > 0 THEN corr(header_optional_sizeof_code, general_has_resources) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_code' AS a, 'general_has_signature' AS b, CASE WHEN var_pop(header_optional_sizeof_code) > 0 AND var_pop(general_has_signature) > 0 THEN corr(header_optional_sizeof_code, general_has_signature) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_code' AS a, 'general_has_tls' AS b, CASE WHEN var_pop(header_optional_sizeof_code) > 0 AND var_pop(general_has_tls) > 0 THEN corr(header_optional_sizeof_code, general_has_tls) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_code' AS a, 'general_symbols' AS b, CASE WHEN var_pop(header_optional_sizeof_code) > 0 AND var_pop(general_symbols) > 0 THEN corr(header_optional_sizeof_code, general_symbols) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_code' AS a, 'header_coff_timestamp' AS b, CASE WHEN var_pop(header_optional_sizeof_code) > 0 AND var_pop(header_coff_timestamp) > 0 THEN corr(header_optional_sizeof_code, header_coff_timestamp) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_code' AS a, 'header_optional_major_image_version' AS b, CASE WHEN var_pop(header_optional_sizeof_code) > 0 AND var_pop(header_optional_major_image_version) > 0 THEN corr(header_optional_sizeof_code, header_optional_major_image_version) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_code' AS a, 'header_optional_minor_image_version' AS b, CASE WHEN var_pop(header_optional_sizeof_code) > 0 AND var_pop(header_optional_minor_image_version) > 0 THEN corr(header_optional_sizeof_code, header_optional_minor_image_version) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_code' AS a, 'header_optional_major_linker_version' AS b, CASE WHEN var_pop(header_optional_sizeof_code) > 0 AND var_pop(header_optional_major_linker_version) > 0 THEN corr(header_optional_sizeof_code, header_optional_major_linker_version) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_code' AS a, 'header_optional_minor_linker_version' AS b, CASE WHEN var_pop(header_optional_sizeof_code) > 0 AND var_pop(header_optional_minor_linker_version) > 0 THEN corr(header_optional_sizeof_code, header_optional_minor_linker_version) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_code' AS a, 'header_optional_major_operating_system_version' AS b, CASE WHEN var_pop(header_optional_sizeof_code) > 0 AND var_pop(header_optional_major_operating_system_version) > 0 THEN corr(header_optional_sizeof_code, header_optional_major_operating_system_version) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_code' AS a, 'header_optional_minor_operating_system_version' AS b, CASE WHEN var_pop(header_optional_sizeof_code) > 0 AND var_pop(header_optional_minor_operating_system_version) > 0 THEN corr(header_optional_sizeof_code, header_optional_minor_operating_system_version) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_code' AS a, 'header_optional_major_subsystem_version' AS b, CASE WHEN var_pop(header_optional_sizeof_code) > 0 AND var_pop(header_optional_major_subsystem_version) > 0 THEN corr(header_optional_sizeof_code, header_optional_major_subsystem_version) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_code' AS a, 'header_optional_minor_subsystem_version' AS b, CASE WHEN var_pop(header_optional_sizeof_code) > 0 AND var_pop(header_optional_minor_subsystem_version) > 0 THEN corr(header_optional_sizeof_code, header_optional_minor_subsystem_version) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_code' AS a, 'header_optional_sizeof_code' AS b, CASE WHEN var_pop(header_optional_sizeof_code) > 0 AND var_pop(header_optional_sizeof_code) > 0 THEN corr(header_optional_sizeof_code, header_optional_sizeof_code) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_code' AS a, 'header_optional_sizeof_headers' AS b, CASE WHEN var_pop(header_optional_sizeof_code) > 0 AND var_pop(header_optional_sizeof_headers) > 0 THEN corr(header_optional_sizeof_code, header_optional_sizeof_headers) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_code' AS a, 'header_optional_sizeof_heap_commit' AS b, CASE WHEN var_pop(header_optional_sizeof_code) > 0 AND var_pop(header_optional_sizeof_heap_commit) > 0 THEN corr(header_optional_sizeof_code, header_optional_sizeof_heap_commit) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_headers' AS a, 'general_size' AS b, CASE WHEN var_pop(header_optional_sizeof_headers) > 0 AND var_pop(general_size) > 0 THEN corr(header_optional_sizeof_headers, general_size) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_headers' AS a, 'general_vsize' AS b, CASE WHEN var_pop(header_optional_sizeof_headers) > 0 AND var_pop(general_vsize) > 0 THEN corr(header_optional_sizeof_headers, general_vsize) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_headers' AS a, 'general_has_debug' AS b, CASE WHEN var_pop(header_optional_sizeof_headers) > 0 AND var_pop(general_has_debug) > 0 THEN corr(header_optional_sizeof_headers, general_has_debug) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_headers' AS a, 'general_exports' AS b, CASE WHEN var_pop(header_optional_sizeof_headers) > 0 AND var_pop(general_exports) > 0 THEN corr(header_optional_sizeof_headers, general_exports) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_headers' AS a, 'general_imports' AS b, CASE WHEN var_pop(header_optional_sizeof_headers) > 0 AND var_pop(general_imports) > 0 THEN corr(header_optional_sizeof_headers, general_imports) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_headers' AS a, 'general_has_relocations' AS b, CASE WHEN var_pop(header_optional_sizeof_headers) > 0 AND var_pop(general_has_relocations) > 0 THEN corr(header_optional_sizeof_headers, general_has_relocations) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_headers' AS a, 'general_has_resources' AS b, CASE WHEN var_pop(header_optional_sizeof_headers) > 0 AND var_pop(general_has_resources) > 0 THEN corr(header_optional_sizeof_headers, general_has_resources) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_headers' AS a, 'general_has_signature' AS b, CASE WHEN var_pop(header_optional_sizeof_headers) > 0 AND var_pop(general_has_signature) > 0 THEN corr(header_optional_sizeof_headers, general_has_signature) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_headers' AS a, 'general_has_tls' AS b, CASE WHEN var_pop(header_optional_sizeof_headers) > 0 AND var_pop(general_has_tls) > 0 THEN corr(header_optional_sizeof_headers, general_has_tls) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_headers' AS a, 'general_symbols' AS b, CASE WHEN var_pop(header_optional_sizeof_headers) > 0 AND var_pop(general_symbols) > 0 THEN corr(header_optional_sizeof_headers, general_symbols) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_headers' AS a, 'header_coff_timestamp' AS b, CASE WHEN var_pop(header_optional_sizeof_headers) > 0 AND var_pop(header_coff_timestamp) > 0 THEN corr(header_optional_sizeof_headers, header_coff_timestamp) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_headers' AS a, 'header_optional_major_image_version' AS b, CASE WHEN var_pop(header_optional_sizeof_headers) > 0 AND var_pop(header_optional_major_image_version) > 0 THEN corr(header_optional_sizeof_headers, header_optional_major_image_version) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_headers' AS a, 'header_optional_minor_image_version' AS b, CASE WHEN var_pop(header_optional_sizeof_headers) > 0 AND var_pop(header_optional_minor_image_version) > 0 THEN corr(header_optional_sizeof_headers, header_optional_minor_image_version) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_headers' AS a, 'header_optional_major_linker_version' AS b, CASE WHEN var_pop(header_optional_sizeof_headers) > 0 AND var_pop(header_optional_major_linker_version) > 0 THEN corr(header_optional_sizeof_headers, header_optional_major_linker_version) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_headers' AS a, 'header_optional_minor_linker_version' AS b, CASE WHEN var_pop(header_optional_sizeof_headers) > 0 AND var_pop(header_optional_minor_linker_version) > 0 THEN corr(header_optional_sizeof_headers, header_optional_minor_linker_version) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_headers' AS a, 'header_optional_major_operating_system_version' AS b, CASE WHEN var_pop(header_optional_sizeof_headers) > 0 AND var_pop(header_optional_major_operating_system_version) > 0 THEN corr(header_optional_sizeof_headers, header_optional_major_operating_system_version) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_headers' AS a, 'header_optional_minor_operating_system_version' AS b, CASE WHEN var_pop(header_optional_sizeof_headers) > 0 AND var_pop(header_optional_minor_operating_system_version) > 0 THEN corr(header_optional_sizeof_headers, header_optional_minor_operating_system_version) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_headers' AS a, 'header_optional_major_subsystem_version' AS b, CASE WHEN var_pop(header_optional_sizeof_headers) > 0 AND var_pop(header_optional_major_subsystem_version) > 0 THEN corr(header_optional_sizeof_headers, header_optional_major_subsystem_version) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_headers' AS a, 'header_optional_minor_subsystem_version' AS b, CASE WHEN var_pop(header_optional_sizeof_headers) > 0 AND var_pop(header_optional_minor_subsystem_version) > 0 THEN corr(header_optional_sizeof_headers, header_optional_minor_subsystem_version) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_headers' AS a, 'header_optional_sizeof_code' AS b, CASE WHEN var_pop(header_optional_sizeof_headers) > 0 AND var_pop(header_optional_sizeof_code) > 0 THEN corr(header_optional_sizeof_headers, header_optional_sizeof_code) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_headers' AS a, 'header_optional_sizeof_headers' AS b, CASE WHEN var_pop(header_optional_sizeof_headers) > 0 AND var_pop(header_optional_sizeof_headers) > 0 THEN corr(header_optional_sizeof_headers, header_optional_sizeof_headers) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_headers' AS a, 'header_optional_sizeof_heap_commit' AS b, CASE WHEN var_pop(header_optional_sizeof_headers) > 0 AND var_pop(header_optional_sizeof_heap_commit) > 0 THEN corr(header_optional_sizeof_headers, header_optional_sizeof_heap_commit) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_heap_commit' AS a, 'general_size' AS b, CASE WHEN var_pop(header_optional_sizeof_heap_commit) > 0 AND var_pop(general_size) > 0 THEN corr(header_optional_sizeof_heap_commit, general_size) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_heap_commit' AS a, 'general_vsize' AS b, CASE WHEN var_pop(header_optional_sizeof_heap_commit) > 0 AND var_pop(general_vsize) > 0 THEN corr(header_optional_sizeof_heap_commit, general_vsize) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_heap_commit' AS a, 'general_has_debug' AS b, CASE WHEN var_pop(header_optional_sizeof_heap_commit) > 0 AND var_pop(general_has_debug) > 0 THEN corr(header_optional_sizeof_heap_commit, general_has_debug) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_heap_commit' AS a, 'general_exports' AS b, CASE WHEN var_pop(header_optional_sizeof_heap_commit) > 0 AND var_pop(general_exports) > 0 THEN corr(header_optional_sizeof_heap_commit, general_exports) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_heap_commit' AS a, 'general_imports' AS b, CASE WHEN var_pop(header_optional_sizeof_heap_commit) > 0 AND var_pop(general_imports) > 0 THEN corr(header_optional_sizeof_heap_commit, general_imports) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_heap_commit' AS a, 'general_has_relocations' AS b, CASE WHEN var_pop(header_optional_sizeof_heap_commit) > 0 AND var_pop(general_has_relocations) > 0 THEN corr(header_optional_sizeof_heap_commit, general_has_relocations) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_heap_commit' AS a, 'general_has_resources' AS b, CASE WHEN var_pop(header_optional_sizeof_heap_commit) > 0 AND var_pop(general_has_resources) > 0 THEN corr(header_optional_sizeof_heap_commit, general_has_resources) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_heap_commit' AS a, 'general_has_signature' AS b, CASE WHEN var_pop(header_optional_sizeof_heap_commit) > 0 AND var_pop(general_has_signature) > 0 THEN corr(header_optional_sizeof_heap_commit, general_has_signature) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_heap_commit' AS a, 'general_has_tls' AS b, CASE WHEN var_pop(header_optional_sizeof_heap_commit) > 0 AND var_pop(general_has_tls) > 0 THEN corr(header_optional_sizeof_heap_commit, general_has_tls) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_heap_commit' AS a, 'general_symbols' AS b, CASE WHEN var_pop(header_optional_sizeof_heap_commit) > 0 AND var_pop(general_symbols) > 0 THEN corr(header_optional_sizeof_heap_commit, general_symbols) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_heap_commit' AS a, 'header_coff_timestamp' AS b, CASE WHEN var_pop(header_optional_sizeof_heap_commit) > 0 AND var_pop(header_coff_timestamp) > 0 THEN corr(header_optional_sizeof_heap_commit, header_coff_timestamp) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_heap_commit' AS a, 'header_optional_major_image_version' AS b, CASE WHEN var_pop(header_optional_sizeof_heap_commit) > 0 AND var_pop(header_optional_major_image_version) > 0 THEN corr(header_optional_sizeof_heap_commit, header_optional_major_image_version) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_heap_commit' AS a, 'header_optional_minor_image_version' AS b, CASE WHEN var_pop(header_optional_sizeof_heap_commit) > 0 AND var_pop(header_optional_minor_image_version) > 0 THEN corr(header_optional_sizeof_heap_commit, header_optional_minor_image_version) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_heap_commit' AS a, 'header_optional_major_linker_version' AS b, CASE WHEN var_pop(header_optional_sizeof_heap_commit) > 0 AND var_pop(header_optional_major_linker_version) > 0 THEN corr(header_optional_sizeof_heap_commit, header_optional_major_linker_version) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_heap_commit' AS a, 'header_optional_minor_linker_version' AS b, CASE WHEN var_pop(header_optional_sizeof_heap_commit) > 0 AND var_pop(header_optional_minor_linker_version) > 0 THEN corr(header_optional_sizeof_heap_commit, header_optional_minor_linker_version) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_heap_commit' AS a, 'header_optional_major_operating_system_version' AS b, CASE WHEN var_pop(header_optional_sizeof_heap_commit) > 0 AND var_pop(header_optional_major_operating_system_version) > 0 THEN corr(header_optional_sizeof_heap_commit, header_optional_major_operating_system_version) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_heap_commit' AS a, 'header_optional_minor_operating_system_version' AS b, CASE WHEN var_pop(header_optional_sizeof_heap_commit) > 0 AND var_pop(header_optional_minor_operating_system_version) > 0 THEN corr(header_optional_sizeof_heap_commit, header_optional_minor_operating_system_version) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_heap_commit' AS a, 'header_optional_major_subsystem_version' AS b, CASE WHEN var_pop(header_optional_sizeof_heap_commit) > 0 AND var_pop(header_optional_major_subsystem_version) > 0 THEN corr(header_optional_sizeof_heap_commit, header_optional_major_subsystem_version) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_heap_commit' AS a, 'header_optional_minor_subsystem_version' AS b, CASE WHEN var_pop(header_optional_sizeof_heap_commit) > 0 AND var_pop(header_optional_minor_subsystem_version) > 0 THEN corr(header_optional_sizeof_heap_commit, header_optional_minor_subsystem_version) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_heap_commit' AS a, 'header_optional_sizeof_code' AS b, CASE WHEN var_pop(header_optional_sizeof_heap_commit) > 0 AND var_pop(header_optional_sizeof_code) > 0 THEN corr(header_optional_sizeof_heap_commit, header_optional_sizeof_code) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_heap_commit' AS a, 'header_optional_sizeof_headers' AS b, CASE WHEN var_pop(header_optional_sizeof_heap_commit) > 0 AND var_pop(header_optional_sizeof_headers) > 0 THEN corr(header_optional_sizeof_heap_commit, header_optional_sizeof_headers) END AS r FROM z  UNION ALL SELECT 'header_optional_sizeof_heap_commit' AS a, 'header_optional_sizeof_heap_commit' AS b, CASE WHEN var_pop(header_optional_sizeof_heap_commit) > 0 AND var_pop(header_optional_sizeof_heap_commit) > 0 THEN corr(header_optional_sizeof_heap_commit, header_optional_sizeof_heap_commit) END AS r FROM z
),
s AS (SELECT a, sum(abs(r)) AS s FROM pr WHERE r IS NOT NULL GROUP BY a),
kept AS (SELECT a FROM s WHERE s > 1.5)
SELECT a AS feature_a, b AS feature_b, abs(r) AS abs_corr FROM pr
WHERE a < b AND r IS NOT NULL AND a IN (SELECT a FROM kept) AND b IN (SELECT a FROM kept)
