"""Business reports over the customer mart and its source orders."""
