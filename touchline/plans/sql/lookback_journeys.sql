SELECT * FROM journey_records WHERE timestamp::TIMESTAMP >= TIMESTAMP '2025-04-28 00:00:00' - INTERVAL 30 DAY
