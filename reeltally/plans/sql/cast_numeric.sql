-- uses: plain_numbers
SELECT * EXCLUDE (first_piece) FROM plain_numbers
