"""Given names by script and gender.

Names that are also everyday words or well-known places, such as Will, May or
Virginia, are left out: before a capitalised word they are mostly no name."""

from __future__ import annotations

_NAMES = {
    ("latin", "f"): """
        Abigail Adele Adriana Agata Agnes Agnieszka Aicha Aisha Alejandra Aleksandra Alessandra Alexandra Alice
        Alicia Alina Aline Alison Amanda Amelia Amina Amy Ana Anastasia Andrea Angela Angelica Angelina Anika
        Anita Anja Anjali Ann Anna Anne Anne-Marie Annette Annika Antonia Anya Ashley Astrid Audrey Aurora Ayesha
        Ayşe Barbara Beata Beatrice Beatriz Bernadette Beth Bettina Betty Bianca Birgit Brenda Bridget Brigitte
        Britta Camila Camille Carla Carmen Carol Carolina Caroline Carolyn Caterina Catherine Cecilia Charlotte
        Chiara Chloe Christa Christina Christine Cindy Clara Claire Claudia Colleen Concepción Cristina Cynthia
        Dagmar Daniela Danielle Deborah Debra Deepika Denise Diana Diane Divya Dolores Dominique Donna Dora
        Doris Dorothy Edith Eileen Elaine Eleanor Elena Eleni Elif Elisa Elisabeth Elise Eliza Elizabeth Ella Ellen
        Elsa Emily Emma Erika Esther Eva Evelyn Ewa Farah Fatima Fatma Federica Fernanda Fiona Frances Francesca
        Françoise Frida Gabriela Gabriele Gabrielle Genevieve Gertrud Gisela Giulia Gloria Greta Gwendolyn Hanna
        Hannah Heather Heidi Helen Helena Helga Hélène Ines Inga Ingrid Irene Irina Isabel Isabella Isabelle
        Jacqueline Jana Jane Janet Janice Jasmin Jasmine Jean Jeanne Jennifer Jessica Jill Joan Joanna Johanna
        Josephine Joyce Juana Judith Judy Julia Juliana Julie Juliette Justyna Kamala Karen Karin Karina Karla
        Katarzyna Kate Katharina Katherine Kathleen Kathryn Kathy Katja Kavita Kelly Khadija Kimberly Kirsten
        Klara Kristin Kristina Lakshmi Larissa Laura Lauren Leila Lena Leonie Leticia Lina Linda Lisa Liv Louise
        Lucia Lucie Lucy Luisa Lydia Madeleine Magdalena Małgorzata Manuela Margaret Margarita Margot Maria
        Mariam Marianne Marie Marina Marion Marlene Marta Martha Martina Mary Maryam Mathilde Matilda Maya Meera
        Megan Melanie Melissa Mercedes Mia Michelle Mila Mireille Miriam Molly Monica Monika Monique Nadia Nadine
        Nancy Naomi Natalia Natalie Natasha Neha Nicole Nina Nora Norma Odile Olga Olivia Oksana Pamela Paola
        Patricia Paula Pauline Petra Phyllis Pilar Pooja Priya Priyanka Rachel Raquel Rebecca Regina Renata
        Renate Rita Roberta Rosa Rosemary Roxana Ruth Sabine Sabrina Samantha Sandra Sanna Sara Sarah Shanti
        Sharon Shirley Silvia Simone Sofia Sofie Sonia Sophia Sophie Stefanie Stella Stephanie Sunita Susan
        Susana Susanne Suzanne Svetlana Sylvia Sylvie Tamara Tania Tanja Tatiana Teresa Theresa Tiffany Tina Ulrike
        Ursula Valentina Valeria Valerie Vanessa Vera Veronica Véronique Victoria Virginie Vivian Wanda Wendy Ximena
        Yasmin Yolanda Yvette Yvonne Zainab Zeynep Zoe Zofia""",
    ("latin", "m"): """
        Aaron Abdul Abdullah Abraham Adam Adrian Ahmed Ahmet Alain Alan Albert Alberto Alejandro Aleksander
        Alessandro Alex Alexander Alexandre Alexei Alfonso Alfred Ali Álvaro Amir Amit Anders Andreas Andrei
        Andrew Andrés Andrzej André Angelo Anil Anthony Antoine Anton Antonio Antti Arjun Armando Arnaud Arne
        Arthur Arturo Arun Ashok Axel Barry Bartosz Bastian Benjamin Bernard Bernd Björn Bogdan Boris Brandon
        Brian Bruce Bruno Bryan Carl Carlo Carlos Cedric César Charles Christian Christoph Christophe
        Christopher Claude Claudio Clemens Clément Colin Connor Craig Cristian Damian Daniel Daniele Danny Darren
        David Davide Deepak Dennis Derek Didier Diego Dieter Dietmar Dimitri Dirk Dmitri Dominik Donald Douglas
        Duncan Dylan Eduardo Edward Edwin Elias Emil Emilio Emmanuel Enrico Enrique Eric Erik Ernesto Ernst
        Esteban Étienne Eugene Fabian Fabio Fabrice Federico Felipe Felix Ferdinand Fernando Filip Florian
        Francesco Francis Francisco François Franz Fred Frederick Friedrich Fritz Gabriel Gareth Gary Geoffrey
        George Georg Gerald Gerard Gerhard Gianluca Gilbert Gilles Giorgio Giovanni Giuseppe Gonzalo Gordon Graham
        Greg Gregor Gregory Grzegorz Guillaume Guillermo Günter Gustav Hamza Hans Harald Harold Harry Hassan
        Hector Heinrich Heinz Helmut Henri Henrik Henry Herbert Hermann Hiroshi Horst Howard Hugh Hugo Hussein
        Ian Ibrahim Ignacio Igor Imran Isaac Ivan Jacek Jack Jacob Jacques Jaime Jakob Jakub James Jan Jason
        Javier Jean Jean-Claude Jean-Luc Jean-Pierre Jeff Jeffrey Jens Jeremy Jerome Jerzy Jesús Jim Joachim João Joe
        Joel Johan Johann Johannes John Johnny Jonas Jonathan Jorge José Josef Joseph Joshua Juan Juha Julian
        Julien Jürgen Justin Kamal Karl Karsten Keith Kenji Kenneth Kevin Khalid Klaus Konrad Krishna Krzysztof
        Kumar Kurt Kyle Larry Lars Laurent Lawrence Leo Leon Leonard Leonardo Lewis Liam Lorenzo Louis Luc Luca
        Lucas Luigi Luis Lukas Łukasz Maciej Magnus Mahmoud Manfred Manuel Marc Marcel Marcin Marco Marek Mario
        Marius Markus Martin Massimo Mathieu Matteo Matthew Matthias Maurice Mauricio Max Maximilian Mehmet
        Michael Michał Michel Miguel Mikael Mike Mikhail Mohamed Mohammad Mohammed Muhammad Murat Mustafa Nathan
        Neil Nicholas Nicola Nicolas Niels Nigel Nikhil Nikolai Nils Norman Olaf Oleg Oliver Olivier Omar Oscar
        Oskar Otto Pablo Paolo Pascal Patrick Paul Paulo Pavel Pawel Paweł Pedro Per Peter Petr Philip Philipp
        Philippe Pierre Piotr Rafael Rahul Rainer Rajesh Ralph Ramón Raúl Ravi Raymond René Reinhard Ricardo
        Richard Robert Roberto Rodrigo Roger Rohit Roland Rolf Roman Ronald Rüdiger Rudolf Russell Ryan Salvatore
        Sam Samuel Sandeep Sanjay Scott Sean Sebastian Serge Sergei Sergio Simon Stanislav Stefan Stefano Stephen
        Steve Steven Stuart Suresh Sven Takashi Tariq Terry Theodore Thierry Thomas Thorsten Tim Timothy Tobias Tom
        Tomasz Tomás Tony Torsten Travis Trevor Udo Ulrich Umberto Uwe Vadim Valentin Vicente Victor Vijay Vikram
        Vincent Vincenzo Vladimir Walter Warren Werner Wilhelm William Wojciech Wolfgang Xavier Yannick Yusuf Yves
        Zachary Zbigniew""",
    ("cyrillic", "f"): """
        Александра Алина Алиса Алла Анастасия Ангелина Анна Антонина Валентина Валерия Варвара Вера Вероника
        Виктория Галина Дарья Диана Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кира
        Клавдия Кристина Ксения Лариса Лидия Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана
        Олена Ольга Полина Раиса Светлана София Софья Тамара Татьяна Ульяна Юлия Яна""",
    ("cyrillic", "m"): """
        Александр Алексей Анатолий Андрей Антон Аркадий Артём Артур Богдан Борис Вадим Валентин Валерий Василий
        Виктор Виталий Владимир Владислав Володимир Вячеслав Геннадий Георгий Григорий Даниил Денис Дмитрий
        Евгений Егор Иван Игорь Илья Кирилл Константин Леонид Максим Матвей Михаил Никита Николай Олег Павел Пётр
        Роман Руслан Семён Сергей Станислав Степан Тарас Тимофей Фёдор Юрий Яков Ярослав""",
    ("greek", "f"): """
        Αγγελική Αικατερίνη Αλεξάνδρα Αναστασία Άννα Βασιλική Γεωργία Δέσποινα Δήμητρα Ειρήνη Ελένη Ευαγγελία
        Ιωάννα Κατερίνα Κωνσταντίνα Μαρία Παναγιώτα Παρασκευή Σοφία Χριστίνα""",
    ("greek", "m"): """
        Αθανάσιος Αλέξανδρος Ανδρέας Αντώνης Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Δημήτριος Ευάγγελος Ηλίας
        Ιωάννης Κώστας Κωνσταντίνος Μιχάλης Νίκος Νικόλαος Παναγιώτης Σπύρος Χρήστος""",
}
GIVEN = {kind: sorted(set(names.split())) for kind, names in _NAMES.items()}
