SELECT o.customerId, o.scanCount, o.userVisitCount, o.refuteReject, r.refuteRejectPercent
FROM outcomes o JOIN risk_block r USING (customerId)
WHERE r.isRisky = 1
