"""Plans: compositions of operators into the warehouse's layers and jobs."""
