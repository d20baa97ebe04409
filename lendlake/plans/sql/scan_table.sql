SELECT isbn, book_title, category, rental_price, status, author, publisher FROM books
