-- Marketplace list and portals side by side per code.
SELECT COALESCE(m.code, p.code) AS code, m.name, p.base_url
FROM marketplaces m
FULL OUTER JOIN portals p ON p.code = m.code
