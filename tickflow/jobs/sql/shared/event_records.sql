SELECT DISTINCT * FROM event_deliveries
