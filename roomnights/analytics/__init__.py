"""Business analytics for occupancy, leases, vacancies, stays and tenants."""
