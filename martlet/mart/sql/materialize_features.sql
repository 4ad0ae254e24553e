-- Storing the mart and reading it back changes nothing.
-- uses: customer_features
SELECT * FROM customer_features
