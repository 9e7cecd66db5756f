-- Numeric leaves of general, header and section as flat columns.
WITH lab AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS rn FROM pe_records)
  WHERE rn <= 25000 AND label IN (0, 1)
)
SELECT source_file, line_no, label,
       general.size AS general_size,
       general.vsize AS general_vsize,
       general.has_debug AS general_has_debug,
       general.exports AS general_exports,
       general.imports AS general_imports,
       general.has_relocations AS general_has_relocations,
       general.has_resources AS general_has_resources,
       general.has_signature AS general_has_signature,
       general.has_tls AS general_has_tls,
       general.symbols AS general_symbols,
       header.coff.timestamp AS header_coff_timestamp,
       header.optional.major_image_version AS header_optional_major_image_version,
       header.optional.minor_image_version AS header_optional_minor_image_version,
       header.optional.major_linker_version AS header_optional_major_linker_version,
       header.optional.minor_linker_version AS header_optional_minor_linker_version,
       header.optional.major_operating_system_version AS header_optional_major_operating_system_version,
       header.optional.minor_operating_system_version AS header_optional_minor_operating_system_version,
       header.optional.major_subsystem_version AS header_optional_major_subsystem_version,
       header.optional.minor_subsystem_version AS header_optional_minor_subsystem_version,
       header.optional.sizeof_code AS header_optional_sizeof_code,
       header.optional.sizeof_headers AS header_optional_sizeof_headers,
       header.optional.sizeof_heap_commit AS header_optional_sizeof_heap_commit
FROM lab
