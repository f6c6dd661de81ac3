-- Shared definitions: the retailer dimension and the kept scans up to $end_date.
WITH parsed_retailers AS (
    SELECT r.*,
           regexp_replace(regexp_replace(retailerCategoryId, '\]+$', ''), '^\[+', '') AS id_text
    FROM retailers r
),
first_ids AS (
    SELECT *, CASE WHEN id_text = '' THEN NULL
                   ELSE CAST(trim(split_part(id_text, ',', 1)) AS BIGINT) END AS first_id
    FROM parsed_retailers
),
dim AS (
    SELECT f.id AS retailerId, f.retailerName, f.mallId AS retailerMallId, f.retailerCategoryId,
           CASE WHEN f.first_id IS NULL THEN 'No_Category' ELSE c.categoryName END AS retailerCategory
    FROM first_ids f LEFT JOIN categories c ON c.id = f.first_id
    UNION ALL SELECT 99999999, 'Not Available', NULL, NULL, 'Not Available'
    UNION ALL SELECT 99999998, 'Promotional', NULL, NULL, 'Promotional'
),
clean AS (
    SELECT s.id, s.customerId, d.retailerId, s.mallId, s.billTotal, s.response, s.createdAt,
           CASE WHEN s.billTotal IS NULL OR s.billTotal = '' THEN 0.0
                ELSE CAST(s.billTotal AS DOUBLE) END AS scan_amount_proc,
           CASE WHEN s.billTotal IS NULL OR s.billTotal = '' THEN CAST(0 AS DECIMAL(18,4))
                ELSE CAST(s.billTotal AS DECIMAL(18,4)) END AS amount_dec,
           d.retailerName, d.retailerMallId, d.retailerCategoryId, d.retailerCategory,
           CAST(s.createdAt AS DATE) AS "Date",
           strftime(s.createdAt, '%H:%M:%S') AS "Time",
           CAST(year(s.createdAt) AS INTEGER) AS "Year",
           monthname(s.createdAt) AS Month_Number,
           monthname(s.createdAt) || '-' || CAST(year(s.createdAt) AS VARCHAR) AS Month_Year,
           CAST(weekofyear(s.createdAt) AS INTEGER) AS Week_Number,
           dayname(s.createdAt) AS Day_of_Week
    FROM customer_scans s
    JOIN dim d ON d.retailerId = CASE WHEN s.retailerId IS NULL OR s.retailerId = '' THEN 99999999
                                      ELSE CAST(s.retailerId AS BIGINT) END
    WHERE s.response IS NOT NULL AND s.response <> 6
      AND CAST(s.createdAt AS DATE) <= DATE '$end_date'
),
accepted AS (
    SELECT * FROM clean WHERE response IN (1, 3, 5)
),
outcomes AS (
    SELECT customerId,
           count(*) FILTER (WHERE response = 0) AS refute,
           count(*) FILTER (WHERE response = 1) AS directSuccess,
           count(*) FILTER (WHERE response = 2) AS directReject,
           count(*) FILTER (WHERE response = 3) AS refuteSuccess,
           count(*) FILTER (WHERE response = 4) AS refuteReject,
           count(*) FILTER (WHERE response = 5) AS manualSuccess,
           count(DISTINCT "Date") AS userVisitCount,
           count(DISTINCT id) AS scanCount,
           min(createdAt) AS firstScan,
           max(createdAt) AS lastScan
    FROM clean GROUP BY customerId
),
visit_days AS (
    SELECT DISTINCT customerId, "Date" FROM clean
),
interval_block AS (
    SELECT customerId, coalesce(round_even(median(gap), 0), 0.0) AS shoppingInterval
    FROM (SELECT customerId,
                 CAST("Date" - lag("Date") OVER (PARTITION BY customerId ORDER BY "Date") AS DOUBLE) AS gap
          FROM visit_days) g
    GROUP BY customerId
),
spend_acc AS (
    SELECT customerId,
           count(DISTINCT mallId) AS numberMalls,
           count(DISTINCT retailerCategoryId) AS totalCategories,
           count(DISTINCT retailerId) AS totalRetailers,
           CAST(sum(amount_dec) AS DOUBLE) AS totalScanAmount,
           CAST(sum(amount_dec) AS DOUBLE) / count(*) AS averageScanAmount
    FROM accepted GROUP BY customerId
),
spend_block AS (
    SELECT o.customerId,
           coalesce(s.numberMalls, 0) AS numberMalls,
           coalesce(s.totalCategories, 0) AS totalCategories,
           coalesce(s.totalRetailers, 0) AS totalRetailers,
           coalesce(s.totalScanAmount, 0.0) AS totalScanAmount,
           coalesce(s.averageScanAmount, 0.0) AS averageScanAmount
    FROM outcomes o LEFT JOIN spend_acc s USING (customerId)
),
risk_block AS (
    SELECT customerId,
           round_even(CAST(refuteSuccess AS DOUBLE) / scanCount * 100, 0) / 100 AS refuteSuccessRate,
           round_even(CAST(refuteReject AS DOUBLE) / scanCount * 100, 0) / 100 AS refuteRejectPercent,
           CAST(CASE WHEN round_even(CAST(refuteReject AS DOUBLE) / scanCount * 100, 0) / 100 >= 0.25
                      AND userVisitCount <= 3 THEN 1 ELSE 0 END AS INTEGER) AS isRisky
    FROM outcomes
),
category_ranks AS (
    SELECT customerId, label,
           row_number() OVER (PARTITION BY customerId ORDER BY n DESC, label ASC) AS rk
    FROM (SELECT customerId, retailerCategory AS label, count(*) AS n
          FROM accepted WHERE retailerCategory IS NOT NULL GROUP BY ALL) t
),
category_block AS (
    SELECT customerId,
           max(label) FILTER (WHERE rk = 1) AS preferredCategory1,
           max(label) FILTER (WHERE rk = 2) AS preferredCategory2,
           max(label) FILTER (WHERE rk = 3) AS preferredCategory3
    FROM category_ranks GROUP BY customerId
),
retailer_ranks AS (
    SELECT customerId, label,
           row_number() OVER (PARTITION BY customerId ORDER BY n DESC, label ASC) AS rk
    FROM (SELECT customerId, retailerName AS label, count(*) AS n
          FROM accepted WHERE retailerName IS NOT NULL GROUP BY ALL) t
),
retailer_block AS (
    SELECT customerId,
           max(label) FILTER (WHERE rk = 1) AS preferredretailer1,
           max(label) FILTER (WHERE rk = 2) AS preferredretailer2,
           max(label) FILTER (WHERE rk = 3) AS preferredretailer3
    FROM retailer_ranks GROUP BY customerId
),
scan_block AS (
    SELECT o.customerId, o.refute, o.directSuccess, o.directReject, o.refuteSuccess, o.refuteReject,
           o.manualSuccess, o.userVisitCount, o.scanCount, i.shoppingInterval, o.firstScan, o.lastScan,
           s.numberMalls, s.totalCategories, s.totalRetailers, s.totalScanAmount, s.averageScanAmount,
           r.isRisky, r.refuteSuccessRate, r.refuteRejectPercent,
           c.preferredCategory1, c.preferredCategory2, c.preferredCategory3,
           t.preferredretailer1, t.preferredretailer2, t.preferredretailer3
    FROM outcomes o
    JOIN interval_block i USING (customerId)
    JOIN spend_block s USING (customerId)
    JOIN risk_block r USING (customerId)
    LEFT JOIN category_block c USING (customerId)
    LEFT JOIN retailer_block t USING (customerId)
)
