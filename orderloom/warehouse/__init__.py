"""Load the customer, order, product and order line tables from staging, and maintain their integrity."""
