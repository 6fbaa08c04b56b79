"""Reports on revenue, products and customers.

Revenue includes orders of every status. Sums ignore nulls.
"""
