SELECT * EXCLUDE (day_paymoney) FROM pay_history_with_day_sums
