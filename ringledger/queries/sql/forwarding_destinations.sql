FROM (SELECT cdrtime, mscid, msisdn,
             unnest(['CFU (Unconditional)', 'CFB (Busy)', 'CFNRC (No Reply)', 'CFNRY (No Reply 2)',
                     'DCF (Default)']) AS forward_type,
             unnest([cfut10fnum, cfbts10fnum, cfnrcts10fnum, cfnryts10fnum,
                     dcfts10fnum]) AS destination
      FROM udc_snapshots)
WHERE destination <> ''
