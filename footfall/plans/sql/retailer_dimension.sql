SELECT retailerId, retailerName, retailerMallId, retailerCategoryId, retailerCategory FROM dim
