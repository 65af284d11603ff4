-- The placings in the markets, with their region.
-- uses: placings
SELECT * FROM placings JOIN markets USING (country)
