-- uses: delivered_headlines
SELECT * FROM delivered_headlines
