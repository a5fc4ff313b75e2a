"""Payment plan lifecycle: schedules, balances, collections and delinquency."""
