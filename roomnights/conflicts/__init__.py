"""Booking conflicts: detect, measure, group and resolve double bookings."""
