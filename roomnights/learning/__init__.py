"""ML models trained on historical bookings and occupancy. Each trains only on data before its cutoff date."""
