-- uses: amended_uploads
SELECT * FROM amended_uploads
