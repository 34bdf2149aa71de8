-- The same, with titles that fit on a tab-separated line.
-- uses: titled_figures
SELECT * REPLACE (replace(title, chr(9), ' ') AS title) FROM titled_figures
