SELECT * EXCLUDE (feed, fetched_at) FROM good_fetches WHERE feed = 'flat'
