-- Known marketplaces by code, in binary order.
SELECT code AS marketplace_code, name FROM marketplaces ORDER BY code
