SELECT * FROM journey_records
