SELECT * FROM seg
