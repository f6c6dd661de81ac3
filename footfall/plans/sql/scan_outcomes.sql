SELECT customerId, refute, directSuccess, directReject, refuteSuccess, refuteReject, manualSuccess,
       userVisitCount, scanCount
FROM outcomes
