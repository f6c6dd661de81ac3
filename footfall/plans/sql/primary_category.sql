SELECT retailerId, retailerCategoryId, retailerCategory FROM dim WHERE retailerId NOT IN (99999999, 99999998)
