-- Row count per province and city.
SELECT count(*)::BIGINT AS ct, provincename, cityname FROM adlog GROUP BY provincename, cityname
