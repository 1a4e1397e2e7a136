-- uses: export_records
SELECT source_file, mscid, coalesce(cdrtime, DATE '2026-01-04') AS cdrtime, msisdn, imsi, tick,
       epsprofileid, epsindmappingcontextid, impi, cfut10fnum, schar
FROM export_records
