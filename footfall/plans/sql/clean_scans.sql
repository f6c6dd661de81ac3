SELECT id, customerId, retailerId, mallId, billTotal, response, createdAt, scan_amount_proc,
       retailerName, retailerMallId, retailerCategoryId, retailerCategory, "Date", "Time", "Year",
       Month_Number, Month_Year, Week_Number, Day_of_Week
FROM clean
