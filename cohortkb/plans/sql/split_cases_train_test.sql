-- Keyed split: md5 of '42:<caseid>' as a fraction of 2^32, below 0.8 trains.
SELECT caseid,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(caseid AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.8
            THEN 'train' ELSE 'test' END AS split
FROM cases_typed
