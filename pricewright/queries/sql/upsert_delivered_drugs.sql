SELECT delivery_id, sent_at, record.* EXCLUDE (delivery_id)
FROM csv_scan AS record
JOIN drug_deliveries USING (delivery_id)
WHERE drug_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY drug_id ORDER BY sent_at DESC, delivery_id DESC) = 1
