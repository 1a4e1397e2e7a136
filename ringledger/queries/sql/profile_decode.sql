-- uses: classified
SELECT cdrtime, mscid, msisdn,
       coalesce(MAP {'215': 'VoLTE', '201': 'RPT (Call Tone)', '203': 'RPT + Call Screening',
                     '205': 'Call Screening', 'N': 'Not Configured'}[tick],
                'TICK ' || tick) AS service_type,
       coalesce(MAP {'5': '5G', '4': '4G+', '3': '4G', '1': '3G/2G'}[pdpcp[:1]],
                'Other') AS network_type,
       coalesce(MAP {'0': 'VoWiFi Enabled', '32': 'Data Only (No VoWiFi)',
                     '128': 'All Data Barred'}[epsaccessrestriction],
                'Unknown (' || epsaccessrestriction || ')') AS vowifi_status,
       volte AND epsinddefcontextid = '' AS missing_apn,
       cfu = '1' AS cfu_on, cfb = '1' AS cfb_on, "hold" = '1' AS hold_on, caw = '1' AS caw_on,
       ts11 = '1' AS ts11_on, ts21 = '1' AS ts21_on, ts22 = '1' AS ts22_on,
       apn_code, ip_address
FROM classified
