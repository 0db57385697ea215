"""recurra: recurring-payment detection as Spark jobs.

Each expense is compared with the same user's expenses of the four previous
calendar months (same category and exact amount), and 35 binary features are
derived from those matches.  A linear classifier over the features tells
whether the expense is a monthly recurring payment.  Everything runs as
DataFrame plans over all users at once.
"""

__all__ = ["schema", "session"]
