-- Daily wins, spend and payments per advertiser.
SELECT advertisersid, substr(requestdate, 1, 10) AS day, count(*)::BIGINT AS wins,
  sum(coalesce(winprice, 0))::DOUBLE / 1000 AS win_spend,
  sum(coalesce(adpayment, 0))::DOUBLE / 1000 AS ad_payment
FROM adlog
WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0
  AND advertisersid <> 0
GROUP BY ALL
