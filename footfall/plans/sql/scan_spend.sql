SELECT customerId, numberMalls, totalCategories, totalRetailers, totalScanAmount, averageScanAmount
FROM spend_block
