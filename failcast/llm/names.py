"""First names, titles and other words that tell names of persons from other capitalised words."""

from __future__ import annotations

# Names that are also everyday words at the start of a sentence (Will, May, Hope) are not listed.
SPANISH = {
    "female": """Adriana Alba Alejandra Alicia Amparo Ana Andrea Ángela Antonia Beatriz Begoña Belén Blanca Carmen Carolina Catalina
        Celia Cristina Daniela Dolores Elena Elvira Encarnación Esperanza Esther Eva Fátima Francisca Gabriela Gloria Guadalupe Inés
        Inmaculada Irene Isabel Josefa Juana Juanita Julia Laura Leticia Lola Lorena Lourdes Lucía Luisa Magdalena Manuela
        Margarita María Mariana Marina Marisol Marta Mercedes Miriam Mónica Montserrat Natalia Noelia Nuria Olga Paloma Paola
        Patricia Paula Raquel Rocío Rosa Rosario Sara Silvia Sofía Sonia Susana Teresa Valentina Verónica Ximena Yolanda""".split(),
    "male": """Adrián Agustín Alberto Alejandro Alfonso Alfredo Álvaro Andrés Ángel Antonio Armando Arturo Benito Bernardo Camilo Carlos
        César Cristian Cristóbal Diego Domingo Eduardo Emilio Enrique Ernesto Esteban Federico Felipe Fernando Francisco Gabriel
        Gerardo Gonzalo Gregorio Guillermo Gustavo Héctor Hernán Hugo Ignacio Iker Ismael Iván Jaime Javier Jesús Joaquín Jorge
        José Juan Julián Julio Leandro Lorenzo Luis Manuel Marcelo Marcos Mariano Mario Mateo Mauricio Miguel Nicolás Óscar Pablo
        Pedro Rafael Ramiro Ramón Raúl Ricardo Roberto Rodrigo Rubén Salvador Santiago Sergio Tomás Vicente Víctor Xavier""".split(),
}
OTHERS = {
    "female": """Abigail Adele Agathe Agnes Aisha Alexandra Alice Alina Alison Amanda Amelia Amélie Amy Anaïs Angela Angelika Anja Anke Ann
        Anna Anne Annette Annie Antje Ashley Astrid Audrey Aurélie Ava Barbara Béatrice Bettina Beth Betty Birgit Brenda Brigitte
        Camille Carla Carol Caroline Catherine Cécile Céline Chantal Charlotte Chloé Christa Christiane Christina Christine Cindy
        Claire Clara Claudia Colette Corinne Cornelia Cynthia Dagmar Deborah Debra Delphine Denise Diana Diane Donna Doris Dorothea
        Dorothy Edith Elisabeth Elizabeth Elke Ella Ellen Élodie Emilia Émilie Emily Emma Erika Eva Evelyn Fatima Florence Frances
        Françoise Franziska Frieda Gabriele Geneviève Gerda Gisela Greta Gudrun Hanna Hannah Hannelore Heather Heidi Heike Helen Helena
        Helga Hélène Hildegard Ida Ilse Ines Inge Ingrid Irina Irmgard Isabella Isabelle Jacqueline Jana Jane Janet Janice Jasmin Jeanne
        Jennifer Jessica Joan Johanna Josephine Joyce Judith Judy Julie Jutta Karen Karin Karoline Katharina Katherine Kathleen Kathrin
        Katja Katrin Kelly Kerstin Kimberly Kristin Laetitia Lara Lea Léa Lena Leonie Lina Linda Lisa Lotte Louise Lucie Lucy Luise
        Madeleine Maja Manon Manuela Margaret Margarete Margot Marguerite Maria Marianne Marie Marilyn Marina Marion Marlene Martha Martina
        Martine Mary Mathilde Megan Mélanie Melissa Mia Michelle Mila Mireille Monika Monique Nadia Nadine Nancy Nathalie Nicole Nina Nora
        Odile Olivia Pamela Pauline Petra Priya Rachel Rebecca Regina Renate Ruth Sabine Sabrina Samantha Sandra Sandrine Sarah
        Sharon Shirley Sigrid Silke Simone Sophia Sophie Stefanie Stephanie Susan Susanne Suzanne Svenja Sylvia Sylvie Tanja Theresa
        Thérèse Tina Ulrike Ursula Uta Valérie Vanessa Véronique Victoria Virginie Waltraud Wendy Yvonne Zoe Zoé""".split(),
    "male": """Aaron Achim Adam Adrian Ahmed Alain Alan Albert Alex Alexander Alexandre Alfred Ali Andreas Andrew André Anthony Antoine Anton
        Armin Arnaud Arnold Arthur Axel Bastien Ben Benjamin Benoît Bernard Bernd Bernhard Bill Björn Bob Boris Brandon Brian Bruce Bruno
        Carl Charles Chris Christian Christoph Christophe Christopher Claude Clemens Craig Cyril Damien Daniel David Denis Dennis Detlef
        Didier Dieter Dietrich Dirk Dominik Dominique Donald Douglas Dylan Eberhard Edgar Edward Edwin Emil Emmanuel Éric Eric Erich Erik
        Ethan Étienne Eugene Fabian Fabien Felix Florian Francis Franck François Frank Franz Fred Frédéric Frederick Friedrich Fritz Gary
        Geoffrey Georg George Georges Gerald Gérard Gerd Gerhard Gilles Günter Günther Guillaume Gunther Guy Hans Harald Harold Harry Hassan
        Heiko Heinrich Heinz Helmut Henri Henrik Henry Herbert Hermann Holger Horst Howard Hubert Ian Ibrahim Isaac Jack Jacob Jacques Jakob
        James Jan Jason Jean Jeff Jeffrey Jens Jeremy Jérôme Jerry Jim Joachim Joe Joel Johann Johannes John Jonas Jonathan Jörg Josef Joseph
        Joshua Julien Jürgen Justin Kai Karl Keith Kenneth Kevin Klaus Konrad Kurt Kyle Larry Lars Laurent Lawrence Leo Leon Léon Louis Luc
        Luca Lucas Ludwig Lukas Lutz Manfred Marc Marcel Marco Marcus Mark Markus Martin Mathias Mathieu Matthew Matthias Maurice Max
        Maximilian Maxime Michael Michel Mike Mohamed Mohammed Moritz Nathan Nicholas Nick Nicolas Niklas Nils Noah Norbert Oliver Olivier
        Oskar Otto Pascal Patrick Paul Peter Phil Philip Philipp Philippe Pierre Rainer Ralf Ralph Raymond Reinhard Rémi René Richard Robert
        Robin Roger Roland Rolf Ronald Rüdiger Rudolf Russell Ryan Sam Samuel Scott Sean Sebastian Sébastien Siegfried Simon Stefan Stephan
        Stéphane Stephen Steve Steven Sven Sylvain Theodor Theodore Thierry Thomas Thorsten Till Tim Timothy Tobias Tom Torsten Tyler Udo
        Ulrich Uwe Victor Viktor Vincent Volker Walter Wayne Werner Wilhelm William Wolfgang Xaver Yann Yannick Yves Zachary""".split(),
}
FIRST_NAMES = {
    **{("latin", gender): sorted({*SPANISH[gender], *OTHERS[gender]}) for gender in ("female", "male")},
    ("cyrillic", "female"): """Александра Алина Алла Анастасия Анна Валентина Вера Виктория Галина Дарья Екатерина Елена Елизавета Зоя Инна
        Ирина Ксения Лариса Лидия Людмила Маргарита Марина Мария Надежда Наталья Нина Оксана Ольга Полина Раиса Светлана София Тамара
        Татьяна Юлия Яна""".split(),
    ("cyrillic", "male"): """Александр Алексей Анатолий Андрей Антон Артём Борис Вадим Валерий Василий Виктор Виталий Владимир Владислав
        Вячеслав Геннадий Георгий Григорий Денис Дмитрий Евгений Иван Игорь Илья Кирилл Константин Леонид Максим Михаил Никита Николай
        Олег Павел Пётр Роман Семён Сергей Станислав Степан Юрий Ярослав""".split(),
}
GENDER = {name: kind for kind, names in FIRST_NAMES.items() for name in names}
TWO_SURNAMES = {*SPANISH["female"], *SPANISH["male"], *FIRST_NAMES["cyrillic", "female"], *FIRST_NAMES["cyrillic", "male"]}

TITLES = set("""Mr Mrs Ms Miss Mister Dr Prof Professor Sir Herr Herrn Frau Monsieur Madame Mme Mlle Señor Señora Señorita Sr Sra Srta Dra
    Doña""".split())
# What comes before a name when people tell theirs.
INTRODUCTIONS = (r"(?:[Mm]y name is|[Mm]ein Name ist|[Ii]ch hei(?:ß|ss)e|[Jj]e m['’]appelle|[Mm]on nom est|[Mm]e llamo|[Mm]i nombre es|"
                 r"[Мм]еня зовут)")
# Between first name and surname; the inner ones only after another (van der, de la), as they are articles too.
PARTICLES = set("von van de del della di da du dos ten ter bin ibn".split())
INNER_PARTICLES = set("der den dem la las los le el".split())
# Capitalised words after a first name or title that are no surname.
NO_SURNAMES = set("""a an and are as at but by can did do does for from had has have he her his i if in is it its not of on or our she so that
    the their then they this to was we were what when where who why will with would you your
    aber als am auch auf aus bei bis das dass dem den der des die doch ein eine er es für hat ich ihr im in ist mit nach nicht oder sie sind so
    um und uns vom von war was wie wir wird zu zum zur
    au aux avec ce ces cette dans des elle en est et il ils je mais nous ou par pas pour que qui sa ses son sur un une vous
    al como con del él ella ellos es esta este las los más no nos para pero por se según si sin su sus también y ya yo
    monday tuesday wednesday thursday friday saturday sunday january february march april june july august september october november december
    montag dienstag mittwoch donnerstag freitag samstag sonntag januar februar märz mai juni juli oktober dezember
    president präsident präsidentin président présidente presidente presidenta doktor doctor professor professorin speaker chairman chairwoman
    minister ministerin ministre ministro ministra direktor direktorin director directora directeur directrice kanzler kanzlerin
    secretary judge juge juez bürgermeister bürgermeisterin""".split())
