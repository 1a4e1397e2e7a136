-- uses: subscribers
FROM subscribers
