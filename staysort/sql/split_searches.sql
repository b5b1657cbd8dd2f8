SELECT DISTINCT srch_id, CASE WHEN substr(md5('42:' || CAST(srch_id AS VARCHAR)), 1, 8) < 'b3333333' THEN 'train' WHEN substr(md5('42:' || CAST(srch_id AS VARCHAR)), 1, 8) < 'd9999999' THEN 'val' ELSE 'test' END AS split FROM search_impressions
