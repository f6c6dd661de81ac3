SELECT customerId, userVisitCount FROM outcomes WHERE userVisitCount > 2
