"""The data model: staged documents, room availability, occupancy and the stored monthly mart."""
