-- Train-split medians of executable features and the missing values they fill per split.
WITH lab AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS rn FROM pe_records)
  WHERE rn <= 25000 AND label IN (0, 1)
),
sp AS (
  SELECT *, CASE WHEN pos < floor(n * 0.7::DOUBLE) THEN 'train'
                 WHEN pos < floor(n * 0.85::DOUBLE) THEN 'validation' ELSE 'test' END AS split
  FROM (SELECT *, row_number() OVER (ORDER BY source_file, line_no) - 1 AS pos, count(*) OVER () AS n FROM lab)
),
fl AS (
  SELECT source_file, line_no, split,
       CASE WHEN lower(general.size::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN general.size::DOUBLE END AS general_size,
       CASE WHEN lower(general.vsize::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN general.vsize::DOUBLE END AS general_vsize,
       CASE WHEN lower(general.has_debug::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN general.has_debug::DOUBLE END AS general_has_debug,
       CASE WHEN lower(general.exports::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN general.exports::DOUBLE END AS general_exports,
       CASE WHEN lower(general.imports::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN general.imports::DOUBLE END AS general_imports,
       CASE WHEN lower(general.has_relocations::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN general.has_relocations::DOUBLE END AS general_has_relocations,
       CASE WHEN lower(general.has_resources::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN general.has_resources::DOUBLE END AS general_has_resources,
       CASE WHEN lower(general.has_signature::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN general.has_signature::DOUBLE END AS general_has_signature,
       CASE WHEN lower(general.has_tls::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN general.has_tls::DOUBLE END AS general_has_tls,
       CASE WHEN lower(general.symbols::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN general.symbols::DOUBLE END AS general_symbols,
       CASE WHEN lower(header.coff.timestamp::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN header.coff.timestamp::DOUBLE END AS header_coff_timestamp,
       CASE WHEN lower(header.optional.major_image_version::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN header.optional.major_image_version::DOUBLE END AS header_optional_major_image_version,
       CASE WHEN lower(header.optional.minor_image_version::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN header.optional.minor_image_version::DOUBLE END AS header_optional_minor_image_version,
       CASE WHEN lower(header.optional.major_linker_version::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN header.optional.major_linker_version::DOUBLE END AS header_optional_major_linker_version,
       CASE WHEN lower(header.optional.minor_linker_version::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN header.optional.minor_linker_version::DOUBLE END AS header_optional_minor_linker_version,
       CASE WHEN lower(header.optional.major_operating_system_version::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN header.optional.major_operating_system_version::DOUBLE END AS header_optional_major_operating_system_version,
       CASE WHEN lower(header.optional.minor_operating_system_version::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN header.optional.minor_operating_system_version::DOUBLE END AS header_optional_minor_operating_system_version,
       CASE WHEN lower(header.optional.major_subsystem_version::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN header.optional.major_subsystem_version::DOUBLE END AS header_optional_major_subsystem_version,
       CASE WHEN lower(header.optional.minor_subsystem_version::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN header.optional.minor_subsystem_version::DOUBLE END AS header_optional_minor_subsystem_version,
       CASE WHEN lower(header.optional.sizeof_code::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN header.optional.sizeof_code::DOUBLE END AS header_optional_sizeof_code,
       CASE WHEN lower(header.optional.sizeof_headers::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN header.optional.sizeof_headers::DOUBLE END AS header_optional_sizeof_headers,
       CASE WHEN lower(header.optional.sizeof_heap_commit::DOUBLE::VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN header.optional.sizeof_heap_commit::DOUBLE END AS header_optional_sizeof_heap_commit
  FROM sp
),
long AS (SELECT * FROM fl UNPIVOT INCLUDE NULLS (v FOR feature IN (general_size, general_vsize, general_has_debug, general_exports, general_imports, general_has_relocations, general_has_resources, general_has_signature, general_has_tls, general_symbols, header_coff_timestamp, header_optional_major_image_version, header_optional_minor_image_version, header_optional_major_linker_version, header_optional_minor_linker_version, header_optional_major_operating_system_version, header_optional_minor_operating_system_version, header_optional_major_subsystem_version, header_optional_minor_subsystem_version, header_optional_sizeof_code, header_optional_sizeof_headers, header_optional_sizeof_heap_commit))),
med AS (SELECT feature, coalesce(median(v) FILTER (WHERE split = 'train'), 0.0) AS median
        FROM long GROUP BY 1)
SELECT feature, median,
       count(*) FILTER (WHERE v IS NULL AND split = 'train') AS filled_train,
       count(*) FILTER (WHERE v IS NULL AND split = 'validation') AS filled_validation,
       count(*) FILTER (WHERE v IS NULL AND split = 'test') AS filled_test
FROM long JOIN med USING (feature) GROUP BY feature, median
