SELECT id AS retailerId,
       CASE WHEN regexp_replace(regexp_replace(retailerCategoryId, '\]+$', ''), '^\[+', '') = ''
            THEN CAST([] AS BIGINT[])
            ELSE list_transform(
                   string_split(regexp_replace(regexp_replace(retailerCategoryId, '\]+$', ''), '^\[+', ''), ','),
                   lambda x: CAST(trim(x) AS BIGINT)) END AS categoryIds
FROM retailers
