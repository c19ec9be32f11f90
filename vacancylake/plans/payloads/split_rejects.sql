SELECT seq, website, web_id, reason FROM decoded_fetches
