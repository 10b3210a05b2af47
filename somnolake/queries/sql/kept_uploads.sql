-- uses: clean_uploads
SELECT * FROM clean_uploads WHERE wins AND is_valid
