SELECT customerId, refuteSuccessRate, refuteRejectPercent, isRisky FROM risk_block
